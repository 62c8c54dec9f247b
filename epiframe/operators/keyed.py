"""Keyed write rules of the stored tables, as DataFrame transforms.

* first write wins (snapshot tables): the row with the smallest ``seq``;
* last write wins (daily tables): the row with the largest ``seq``;
* upsert (dimension): the last update per key replaces the stored row whole.

Plain Parquet has no ``MERGE``; a rule is a query over (stored rows, new
rows) whose result is written to a new folder. Each rule picks one row per
key with ``row_number() == 1``, which Spark plans as a partial group limit
before the shuffle, so a key holding many rows (one country collected far more
often, a retried message) never lands on one reducer in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.envelope import SEQ
from epiframe.operators.latest import latest_per_key


def first_write(rows: DataFrame, keys: list[str], seq: list[str] = SEQ) -> DataFrame:
    """One row per key: the earliest write."""
    return latest_per_key(rows, keys, [F.col(c).asc() for c in seq])


def last_write(rows: DataFrame, keys: list[str], seq: list[str] = SEQ) -> DataFrame:
    """One row per key: the latest write."""
    return latest_per_key(rows, keys, [F.col(c).desc() for c in seq])


def upsert(stored: DataFrame, updates: DataFrame, keys: list[str],
           seq: list[str] = SEQ) -> DataFrame:
    """Stored rows without an update, plus the last update of every key
    (new keys inserted, known keys overwritten in every column, even with
    NULL). Nothing is deleted."""
    columns = stored.columns
    last = last_write(updates, keys, seq).select(*columns)
    kept = stored.join(last.select(*keys), keys, "left_anti")
    return kept.unionByName(last)


def replace(stored: DataFrame, new_rows: DataFrame, keys: list[str],
            seq: list[str] = SEQ) -> DataFrame:
    """Daily replace: the last new row of a key replaces the stored row whole;
    keys without new rows keep theirs."""
    return upsert(stored, new_rows, keys, seq)


def accepted_appends(stored: DataFrame, new_rows: DataFrame, keys: list[str],
                     time_key: str | None = None, seq: list[str] = SEQ) -> DataFrame:
    """New rows to append under a primary key: the first new row per key,
    unless the key is already stored. Stored rows are never rewritten.

    When ``time_key`` is given, the stored side is first cut to the times the
    new rows carry (a semi join against a small set of instants), so a batch
    checks only the stored slices it can collide with rather than the whole
    table; on a date-partitioned store that is partition pruning.
    """
    columns = [c for c in new_rows.columns if c not in seq]
    first = first_write(new_rows, keys, seq).select(*columns)
    stored_keys = stored.select(*keys)
    if time_key:
        instants = first.select(time_key).distinct()
        stored_keys = stored_keys.join(instants, time_key, "left_semi")
    return first.join(stored_keys.distinct(), keys, "left_anti")


def append(stored: DataFrame, new_rows: DataFrame, keys: list[str],
           time_key: str | None = None, seq: list[str] = SEQ) -> DataFrame:
    """Stored rows plus accepted new rows."""
    accepted = accepted_appends(stored, new_rows, keys, time_key, seq)
    return stored.unionByName(accepted.select(*stored.columns))
