"""sinks of deckhand."""
