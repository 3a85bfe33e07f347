"""Jobs: one function per published query, each taking a session and the table folder."""
