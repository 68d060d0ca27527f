"""Bronze listing state: price-change history, extremes, merges and migrations.

The state keeps one row per listing ``(source_id, market)`` with its current
attributes, an embedded history of price change points, the point count and
all-time extremes. Merges never overwrite their input: they return the new
state for the caller to write as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola import schemas
from gondola.functions import text
from gondola.operators.ordering import with_previous

LISTING_KEY = ["source_id", "market"]
ORDER = ["collected_at", "seq"]

# Offer columns that become the listing's current attributes.
CURRENT_COLUMNS = [
    "branch", "ean", "name", "brand", "category", "subcategory", "price",
    "list_price", "image_url", "product_url", "is_kg", "status", "collected_at",
]



def empty_history() -> Column:
    """An empty history array of the declared element type."""
    return F.array().cast(schemas.HISTORY)


def priced_offers(offers: DataFrame) -> DataFrame:
    """Offers with a positive price, the only ones that enter the state."""
    return offers.where(F.col("price").isNotNull() & (F.col("price") > 0))


def price_change_points(offers: DataFrame) -> DataFrame:
    """Offers whose price differs from the listing's previous offer.

    The first offer of a listing is always kept; A, B, A keeps all three and
    A, A keeps one. Repeated rows (same ``seq``) are adjacent and count once.
    """
    rows = priced_offers(offers).select(*LISTING_KEY, *ORDER, "price")
    marked = with_previous(rows, LISTING_KEY, ORDER, "price")
    changed = F.col("is_first") | ~F.col("price").eqNullSafe(F.col("prev_price"))
    return marked.where(changed).select("seq", "source_id", "market", "collected_at", "price")


def price_extremes(state: DataFrame, offers: DataFrame) -> DataFrame:
    """All-time min and max per listing, stored values merged with new offers."""
    new = priced_offers(offers).groupBy(*LISTING_KEY).agg(
        F.min("price").alias("new_min"), F.max("price").alias("new_max")
    )
    old = state.select(*LISTING_KEY, "min_price", "max_price")
    joined = old.join(new, LISTING_KEY, "full_outer")
    return joined.select(
        *LISTING_KEY,
        F.least("min_price", "new_min").alias("min_price"),
        F.greatest("max_price", "new_max").alias("max_price"),
    )


def _newest(cols) -> Column:
    return F.max_by(F.struct(*cols), F.struct(*ORDER))


def _state_seeds(state: DataFrame) -> DataFrame:
    """What new offers are compared with: time, last price, and last ``seq``.

    States written by a stream keep the ``seq`` of their newest offer, so that
    offers of the same instant in a later batch still count as newer.
    """
    last_seq = F.col("last_seq") if "last_seq" in state.columns else F.lit(None).cast("bigint")
    return state.select(
        *LISTING_KEY,
        F.col("collected_at").alias("_state_time"),
        last_seq.alias("_state_seq"),
        F.try_element_at(F.col("history"), F.lit(-1))["price"].alias("_seed"),
        (F.size(F.coalesce("history", empty_history())) > 0).alias("_has_history"),
    )


def _newer(time: Column, seq: Column) -> Column:
    """Whether an offer comes after the state's newest one."""
    same_time = (time == F.col("_state_time")) & (seq > F.col("_state_seq"))
    return F.col("_state_time").isNull() | (time > F.col("_state_time")) | F.coalesce(same_time, F.lit(False))


def fold_offers(state: DataFrame | None, offers: DataFrame) -> DataFrame:
    """Per listing: newest attributes, new history entries and new extremes.

    Only offers newer than their listing's state are folded. The first of them
    is compared with the state's last price, the others with the offer before.
    Without a state every priced offer is folded.
    """
    seeds = None if state is None else _state_seeds(state)
    marked = with_previous(priced_offers(offers), LISTING_KEY, ORDER, ["price", *ORDER], per_key=seeds)
    differs = ~F.col("price").eqNullSafe(F.col("prev_price"))
    if state is None:
        enters = F.col("is_first") | differs
    else:
        marked = marked.where(_newer(F.col("collected_at"), F.col("seq")))
        first_new = F.col("is_first") | ~_newer(F.col("prev_collected_at"), F.col("prev_seq"))
        first_enters = ~F.coalesce(F.col("_has_history"), F.lit(False)) | ~F.col("price").eqNullSafe(F.col("_seed"))
        enters = F.when(first_new, first_enters).otherwise(differs)
    entry = F.struct(
        F.col("collected_at"), F.col("seq"),
        F.to_date("collected_at").alias("day"), F.col("price"),
    )
    return marked.groupBy(*LISTING_KEY).agg(
        _newest([*CURRENT_COLUMNS, "seq"]).alias("cur"),
        F.array_sort(F.collect_list(F.when(enters, entry))).alias("entries"),
        F.min("price").alias("new_min"),
        F.max("price").alias("new_max"),
    )


def _entries_as_history(entries: Column) -> Column:
    return F.transform(entries, lambda e: F.struct(e["day"].alias("day"), e["price"].alias("price")))


def merge_listings(state: DataFrame, offers: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Upsert offers into the listing state (one row per listing of either).

    Only offers newer than the state's ``collected_at`` are folded. Listings
    without newer offers keep their state row unchanged. Merging the same
    offers twice changes nothing, because the second time none is newer.
    ``keep_seq`` adds ``last_seq``, by which a later merge tells offers of the
    same instant apart.
    """
    folded = fold_offers(state, offers)
    new_entries = _entries_as_history(F.col("f.entries"))
    s = state.alias("s")
    joined = s.join(folded.alias("f"), LISTING_KEY, "full_outer")
    has_new = F.col("f.cur").isNotNull()

    def current(name: str) -> Column:
        return F.when(has_new, F.col(f"f.cur.{name}")).otherwise(F.col(f"s.{name}"))

    history = F.when(
        has_new, F.concat(F.coalesce(F.col("s.history"), empty_history()), new_entries)
    ).otherwise(F.col("s.history"))
    out = joined.select(
        *LISTING_KEY,
        *[current(c).alias(c) for c in CURRENT_COLUMNS],
        F.when(has_new, text.normalize_name(F.col("f.cur.name"))).otherwise(F.col("s.name_norm")).alias("name_norm"),
        history.alias("history"),
        F.col("s.n_points").alias("_old_points"),
        F.col("s.min_price").alias("_old_min"),
        F.col("s.max_price").alias("_old_max"),
        F.col("f.new_min"), F.col("f.new_max"),
        F.col("s.legacy_price").alias("legacy_price"),
        F.col("s.legacy_collected_at").alias("legacy_collected_at"),
        F.coalesce(F.col("f.cur.seq"), F.col("s.last_seq") if "last_seq" in state.columns else F.lit(None)).alias("last_seq"),
        has_new.alias("_has_new"),
    )
    out = out.withColumns(
        {
            "n_points": F.when(F.col("_has_new"), F.size("history").cast("bigint")).otherwise(F.col("_old_points")),
            "min_price": F.least("_old_min", "new_min"),
            "max_price": F.greatest("_old_max", "new_max"),
        }
    )
    return out.select(*schemas.LISTING_COLUMNS, *(["last_seq"] if keep_seq else []))


def rebuild_listings(offers: DataFrame) -> DataFrame:
    """The state rebuilt from the whole offer log, so late rows fall in place.

    The same fold as :func:`merge_listings` over an empty state, planned
    without the state joins.
    """
    folded = fold_offers(None, offers)
    history = _entries_as_history(F.col("entries"))
    out = folded.select(
        *LISTING_KEY,
        *[F.col(f"cur.{c}").alias(c) for c in CURRENT_COLUMNS],
        text.normalize_name(F.col("cur.name")).alias("name_norm"),
        history.alias("history"),
        F.size(history).cast("bigint").alias("n_points"),
        F.col("new_min").alias("min_price"),
        F.col("new_max").alias("max_price"),
        F.lit(None).cast(schemas.MONEY).alias("legacy_price"),
        F.lit(None).cast("timestamp").alias("legacy_collected_at"),
    )
    return out.select(*schemas.LISTING_COLUMNS)


def nest_price_history(legacy: DataFrame) -> DataFrame:
    """Nest flat legacy price rows into one time-ordered history per listing.

    Rows without a price or a readable day are skipped; zero prices, repeated
    prices and repeated days are kept. Rows are ordered by their full
    timestamp when the text is one, else by the day, then by ``seq``.
    """
    observed = text.strip_edges(F.col("observed"))
    rows = legacy.where(F.col("price").isNotNull()).select(
        *LISTING_KEY, "seq", "price",
        text.day_of_text(F.col("observed")).alias("day"),
        F.try_to_timestamp(observed).alias("ts"),
    ).where(F.col("day").isNotNull())
    rows = rows.withColumn("ts", F.coalesce("ts", F.col("day").cast("timestamp")))
    nested = rows.groupBy(*LISTING_KEY).agg(
        F.array_sort(F.collect_list(F.struct("ts", "seq", "day", "price"))).alias("h"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    history = F.transform("h", lambda e: F.struct(e["day"].alias("day"), e["price"].alias("price")))
    return nested.select(
        *LISTING_KEY,
        history.alias("history"),
        F.size("h").cast("bigint").alias("n_points"),
        "min_price", "max_price",
    )


def legacy_candidates(state: DataFrame) -> DataFrame:
    """Listings with no history field and non-empty keys."""
    return state.where(
        F.col("history").isNull()
        & (F.coalesce(F.col("source_id"), F.lit("")) != "")
        & (F.coalesce(F.col("market"), F.lit("")) != "")
    )


def attach_legacy_history(state: DataFrame, legacy: DataFrame) -> DataFrame:
    """Legacy listings with their nested series; those without rows pend."""
    nested = nest_price_history(legacy)
    rows = legacy_candidates(state).select(*LISTING_KEY).join(nested, LISTING_KEY, "left")
    return rows.select(
        *LISTING_KEY,
        F.col("history").isNull().alias("pending"),
        "history", "n_points", "min_price", "max_price",
    )


def migrate_legacy_history(state: DataFrame, legacy: DataFrame, as_of) -> DataFrame:
    """Migrated listings: nested history plus legacy price and time moved over.

    The price is the legacy price (a null stays null), the time is the legacy
    time or ``as_of``; legacy fields are cleared. Other columns unchanged.
    """
    nested = nest_price_history(legacy)
    rows = legacy_candidates(state).drop("history", "n_points", "min_price", "max_price")
    rows = rows.join(nested, LISTING_KEY, "inner")
    rows = rows.withColumns(
        {
            "price": F.col("legacy_price"),
            "collected_at": F.coalesce(F.col("legacy_collected_at"), as_of),
            "legacy_price": F.lit(None).cast(schemas.MONEY),
            "legacy_collected_at": F.lit(None).cast("timestamp"),
        }
    )
    return rows.select(*schemas.LISTING_COLUMNS)


def apply_migration(state: DataFrame, migrated: DataFrame) -> DataFrame:
    """The state with migrated listings replaced."""
    rest = state.join(migrated.select(*LISTING_KEY), LISTING_KEY, "left_anti")
    return rest.select(*schemas.LISTING_COLUMNS).unionByName(migrated.select(*schemas.LISTING_COLUMNS))


def purge_obsolete_listings(state: DataFrame) -> DataFrame:
    """Drop listings with no history field; an empty history stays."""
    return state.where(F.col("history").isNotNull())


def history_coverage(state: DataFrame, legacy: DataFrame) -> DataFrame:
    """Progress of the history migration, as one row."""
    stats = state.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("history").isNull()).alias("pending"),
        F.count_if(F.size(F.col("history")) > 0).alias("with_history"),
    )
    legacy_rows = legacy.select(F.count(F.lit(1))).scalar()
    return stats.select(
        F.col("total").cast("bigint"),
        F.col("pending").cast("bigint"),
        F.col("with_history").cast("bigint"),
        F.try_divide(100.0 * (F.col("total") - F.col("pending")), F.col("total")).cast("double").alias("pct_migrated"),
        legacy_rows.cast("bigint").alias("legacy_rows"),
    )
