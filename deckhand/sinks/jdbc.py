"""Publishing the serving table to a relational database over JDBC.

The rows are conformed to the serving widths first (an over-long value fails
before anything is written), then loaded in batches into a staging table
created with typed columns, and only then swapped in for the live table by
two renames in one transaction. A failed load leaves the live table as it
was. Credentials and the connection URL are arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckhand.operators.serving import any_width_violation, conform_serving, ServingWidthError
from deckhand.schemas import CURATED_COLUMNS, SERVING_WIDTHS

# Typed columns of the serving table; text stays the database's unlimited type.
COLUMN_TYPES = ", ".join(f"{c} VARCHAR({w})" for c, w in SERVING_WIDTHS.items() if w is not None)


def export_serving_jdbc(
    curated: DataFrame,
    url: str,
    table: str = "cards",
    properties: dict | None = None,
    batch_size: int = 10_000,
    partitions: int = 8,
) -> DataFrame:
    """Validate, load a staging table in batches, swap it in; returns the live table read back."""
    props = dict(properties or {})
    serving = conform_serving(curated.select(*CURATED_COLUMNS))
    if conform_check(curated):
        raise ServingWidthError("a curated value exceeds its serving width")
    staging = f"{table}_staging"
    (
        serving.repartition(partitions)
        .write.mode("overwrite")
        .option("createTableColumnTypes", COLUMN_TYPES)
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, staging, properties=props)
    )
    _swap(serving.sparkSession, url, props, staging, table)
    return serving.sparkSession.read.jdbc(url, table, properties={**props, "pushDownPredicate": "false"})


def conform_check(curated: DataFrame) -> bool:
    """True when some value would be rejected by the serving widths."""
    lowered = curated.select(*[F.col(c).alias(c.lower()) for c in CURATED_COLUMNS])
    return lowered.filter(any_width_violation(lowered)).limit(1).count() > 0


def _rename(url: str, old: str, new: str) -> str:
    """Table rename statement; Derby spells it RENAME TABLE, most others ALTER TABLE ... RENAME TO."""
    if url.startswith("jdbc:derby:"):
        return f"RENAME TABLE {old} TO {new}"
    return f"ALTER TABLE {old} RENAME TO {new}"


def _swap(spark, url: str, props: dict, staging: str, table: str) -> None:
    """Rename staging to live in one transaction, keeping no window without a table."""
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        meta = conn.getMetaData()
        exists = meta.getTables(None, None, table.upper(), None).next() or meta.getTables(None, None, table, None).next()
        if exists:
            st.executeUpdate(_rename(url, table, f"{table}_previous"))
        st.executeUpdate(_rename(url, staging, table))
        if exists:
            st.executeUpdate(f"DROP TABLE {table}_previous")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
