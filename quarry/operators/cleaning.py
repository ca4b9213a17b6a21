"""Table cleaning: dropping columns, filling nulls, not-null filters and the ticket training table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ticket columns that are mostly empty and are dropped before profiling and training.
SPARSE_TICKET_COLUMNS = [
    "time_first_observed", "intersecting_street", "law_section", "violation_legal_code",
    "to_hours_in_effect", "unregistered_vehicle", "meter_number", "violation_description",
    "no_standing_or_stopping_violation", "hydrant_violation", "double_parking_violation",
    "latitude", "longitude", "community_board", "community_council", "census_tract", "bin",
    "bbl", "nta",
]

# The eight ticket features, in the order they are encoded and published, and the target.
TICKET_FEATURES = [
    "feet_from_curb", "violation_in_front_of_or_opposite", "issuing_agency", "violation_county",
    "plate_type", "violation_code", "registration_state", "issuer_squad",
]
TICKET_TARGET = "violation_precinct"
TICKET_KEY = "summons_number"

NULL_TEXT = "NULL"


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named columns; names the table does not have are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def fill_text_nulls(df: DataFrame, text: str = NULL_TEXT) -> DataFrame:
    """Replace nulls in string columns by ``text``; other columns are unchanged."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.fillna(text, subset=strings) if strings else df


def where_all_present(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows where every named column is non-null (NaN counts as present)."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return df.where(cond)


def sql_over_view(df: DataFrame, query: str) -> DataFrame:
    """Run ``query`` (Spark SQL) over ``df``, which it calls ``{rows}``.

    Spark gives the view a name of its own, so no view of the session is replaced. The query is
    planned together with the view's source, so its filters and column choices still reach the scan.
    """
    return df.sparkSession.sql(query, rows=df)


def repeatable_sample(df: DataFrame, n: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``n`` rows (all rows when there are fewer), the same ones for the same input.

    Rows are ordered by a hash of their values and then by the values themselves, and the first
    ``n`` are kept: each task keeps its own best ``n`` and only those are merged, so no full sort
    or shuffle of the table happens. A row is taken at most as often as it occurs.
    """
    cols = list(columns or df.columns)
    return df.orderBy(F.xxhash64(*cols), *cols).limit(n)


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Drop the sparse ticket columns and fill the remaining text nulls with ``NULL``."""
    return fill_text_nulls(drop_columns(tickets, SPARSE_TICKET_COLUMNS))


def prepare_ticket_training_table(tickets: DataFrame) -> DataFrame:
    """Tickets with a target, nulls filled, keeping the key, the eight features and the target.

    Rows without a target are removed before filling, so a missing target never becomes the
    class ``NULL``.
    """
    kept = tickets.select(TICKET_KEY, *TICKET_FEATURES, TICKET_TARGET).where(F.col(TICKET_TARGET).isNotNull())
    return fill_text_nulls(kept)
