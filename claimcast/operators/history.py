"""Per-vehicle claim history: labels, repeat claims, claim chains and the latest claim."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    translate,
    when,
)

from claimcast.functions.dates import HORIZON_DAYS, whole_days, within_horizon
from claimcast.functions.numbers import finite_sum
from claimcast.operators.ordering import (
    OrderedGroups,
    lead_value,
    position,
    running_sum,
)
from claimcast.sources.schemas import COST
from claimcast.sources.tables import ROW_ID, with_row_ids

HISTORY_COLUMNS = ("claim_id", "vehicle_id", "claim_date")

# Uniquely identifies a labelled row, even among exact duplicates, regardless of input order.
ROW_KEY_COLUMNS = ("_history", "_place")

FINGERPRINT_COLUMN = "_fingerprint"

# A claim with no vehicle or date gets a null history key and is never linked to another claim.
_HISTORY_KEY_EXPR = "IF(claim_date IS NOT NULL, vehicle_id, NULL)"

_CHAIN_COLUMNS = (
    "first_claim_id",
    "vehicle_id",
    "started",
    "ended",
    "claim_count",
    "components",
    "total_cost",
)


def with_fingerprint(claims: DataFrame) -> DataFrame:
    """Add a content hash to each row, to break ties between sheet rows that share an id."""
    hash_columns = [f"`{name}`" for name in claims.columns if name != ROW_ID]
    return claims.withColumn(
        FINGERPRINT_COLUMN, expr(f"xxhash64({', '.join(hash_columns)})")
    )


def label_rows(
    claims: DataFrame,
    tiebreak: Sequence[str] = (),
    horizon_days: int = HORIZON_DAYS,
    row_key: bool = False,
) -> DataFrame:
    """Add ``next_claim_date`` and a 0/1 ``label`` marking another claim within the horizon.

    Rows are not deduplicated, so duplicates follow each other with a gap of 0 days. Rows with the
    same vehicle and timestamp are ordered by claim id and then by ``tiebreak``, nulls last. Set
    ``row_key`` to add ``ROW_KEY_COLUMNS``.
    """
    sort_keys = ["claim_date", *_nulls_last("claim_id", *tiebreak), ROW_ID]
    df = with_row_ids(claims).withColumn("_history", expr(_HISTORY_KEY_EXPR))
    windows = {"next_claim_date": lead_value("claim_date")}
    if row_key:
        windows["_place"] = position()
    linked_df = (
        OrderedGroups.of(df, ["_history"], sort_keys).with_columns(**windows).rows()
    )
    labelled_df = _with_label(
        _nullify_outside_history(linked_df, "next_claim_date"), horizon_days
    )
    return labelled_df.drop(ROW_ID) if row_key else labelled_df.drop(ROW_ID, "_history")


def label_claims(
    claims: DataFrame, keep: Sequence[str] = (), horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Label claims like :func:`label_rows`, but deduplicate them and also add ``next_claim_id``.

    Of the input columns, only ``HISTORY_COLUMNS`` and ``keep`` are retained.
    """
    df = with_row_ids(claims, [*HISTORY_COLUMNS, *keep]).withColumn(
        "_history", expr(_HISTORY_KEY_EXPR)
    )
    linked_df = (
        _with_adjacent_claim(df, ["_history"], "next")
        .rows()
        .filter(_is_last_duplicate("next"))
    )
    linked_df = _nullify_outside_history(linked_df, "next_claim_id", "next_claim_date")
    return _with_label(linked_df, horizon_days).drop(ROW_ID, "_history")


def _with_adjacent_claim(
    df: DataFrame, by: Sequence[str], direction: str
) -> OrderedGroups:
    """Add the ``claim_id`` and ``claim_date`` of the 'next' or 'previous' row in each group."""
    sort_keys = ["claim_date", "claim_id", ROW_ID]
    windows = {
        f"{direction}_{name}": lead_value(name) for name in ("claim_id", "claim_date")
    }
    return OrderedGroups.of(df, by, sort_keys, direction == "previous").with_columns(
        **windows
    )


def _is_last_duplicate(direction: str) -> Column:
    """Return whether a row is the last one with its claim id.

    Duplicates are adjacent after sorting, so deduplicating this way needs no extra shuffle.
    """
    return ~col("claim_id").eqNullSafe(col(f"{direction}_claim_id"))


def _with_label(df: DataFrame, horizon_days: int) -> DataFrame:
    has_follow_up = within_horizon("claim_date", "next_claim_date", horizon_days)
    return df.withColumn("label", has_follow_up.cast("int"))


def _nullify_outside_history(df: DataFrame, *columns: str) -> DataFrame:
    in_history = isnotnull("_history")
    return df.withColumns({name: when(in_history, col(name)) for name in columns})


def censor_labels(claims: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Label distinct claims, leaving the label null for right-censored claims.

    A claim is censored if it has no follow-up and its horizon extends past the latest claim date.
    """
    cutoff_date = claims.agg(F.max("claim_date")).scalar()
    labelled_df = label_claims(
        claims.dropna(subset=HISTORY_COLUMNS), horizon_days=horizon_days
    )
    is_horizon_open = within_horizon("claim_date", "cut_off", horizon_days)
    return labelled_df.withColumn("cut_off", cutoff_date).select(
        "claim_id",
        "vehicle_id",
        when((col("label") == 1) | ~is_horizon_open, col("label")).alias("label"),
        whole_days("claim_date", coalesce("next_claim_date", "cut_off")).alias(
            "days_observed"
        ),
    )


def compute_class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the class counts, positive rate and balancing weight for positives."""
    return labelled_df.selectExpr(
        "count_if(label = 1) AS positives", "count_if(label = 0) AS negatives"
    ).selectExpr(
        "*",
        "try_divide(positives, positives + negatives) AS positive_rate",
        "negatives / greatest(positives, 1) AS positive_weight",
    )


def get_latest_claims(
    claims: DataFrame,
    columns: Sequence[Column | str],
    *extra_aggs: Column,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return one row per vehicle with ``columns`` from its latest claim, plus any ``extra_aggs``.

    A claim with a null date counts as the latest. Ties are broken by highest claim id and then by
    lowest ``tiebreak``, nulls last. Using a plain aggregation allows partial aggregation before
    the shuffle and also works on streaming DataFrames.
    """
    descending_date_key = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - claim_date")
    sort_key = struct(
        descending_date_key, *_nulls_last(_descending_id_sort_key(claims), *tiebreak)
    )
    latest = min_by(struct(*columns), sort_key).alias("latest")
    vehicles = (
        claims.filter("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id")
        .agg(latest, *extra_aggs)
    )
    return vehicles.select("vehicle_id", "latest.*", *vehicles.columns[2:])


def _descending_id_sort_key(claims: DataFrame) -> Column:
    """Return the complement of the claim id, which reverses its sort order.

    String ids are complemented in hex and end with a sentinel greater than any hex digit, so a
    prefix sorts after the longer ids that start with it.
    """
    if dict(claims.dtypes)["claim_id"] != "string":
        return bitwise_not("claim_id")
    hex_digits = "0123456789ABCDEF"
    return concat(translate(F.hex("claim_id"), hex_digits, hex_digits[::-1]), lit("G"))


def _nulls_last(*keys: Column | str) -> list[Column | str]:
    return [part for key in keys for part in (isnull(key), key)]


def detect_repeats(claims: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Link each distinct claim to the previous claim for the same vehicle and component."""
    df = with_row_ids(claims, [*HISTORY_COLUMNS, "component_id"])
    df = df.withColumn(
        "_history", when(isnotnull("component_id"), expr(_HISTORY_KEY_EXPR))
    )
    linked_df = _with_adjacent_claim(
        df, ["_history", "component_id"], "previous"
    ).rows()
    linked_df = linked_df.filter(_is_last_duplicate("previous"))
    return _nullify_outside_history(
        linked_df, "previous_claim_id", "previous_claim_date"
    ).select(
        "claim_id",
        "previous_claim_id",
        whole_days("previous_claim_date", "claim_date").alias("days_since"),
        within_horizon("previous_claim_date", "claim_date", horizon_days).alias(
            "is_repeat"
        ),
    )


def find_chains(claims: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Summarise each vehicle's runs of two or more claims whose gaps are within the horizon."""
    valid_df = claims.dropna(subset=HISTORY_COLUMNS)
    df = with_row_ids(valid_df, [*HISTORY_COLUMNS, "component_id", COST])
    is_chain_start = ~within_horizon("previous_claim_date", "claim_date", horizon_days)
    # Rows are sorted newest first, so a chain's id is the number of chains that started after it.
    chained_df = (
        _with_adjacent_claim(df, ["vehicle_id"], "previous")
        .with_columns(starts=running_sum(is_chain_start.cast("int")))
        .rows()
        .withColumn("chain", col("starts") - is_chain_start.cast("int"))
        .filter(_is_last_duplicate("previous"))
    )
    return (
        chained_df.groupBy("vehicle_id", "chain")
        .agg(
            F.max(when(is_chain_start, col("claim_id"))).alias("first_claim_id"),
            F.min("claim_date").alias("started"),
            F.max("claim_date").alias("ended"),
            count("*").alias("claim_count"),
            count_distinct("component_id").alias("components"),
            finite_sum(COST).alias("total_cost"),
        )
        .filter("claim_count > 1")
        .select(*_CHAIN_COLUMNS)
    )
