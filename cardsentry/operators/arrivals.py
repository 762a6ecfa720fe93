"""Scoring new messages in the order they arrived, from the state of earlier runs.

A run takes the messages that no earlier run has had, scores them and saves the state
the next run starts from: each card's last clocks and last position, and which
offsets were read.  Streaming micro-batches and scheduled jobs are both such runs.

A card's events are judged one after another, yet one card may hold most of a run.  So
they are cut into blocks of offsets, and each (card, block) is handled by itself:

* inside a block, window functions give every event its history;
* a block's summary is its last few clocks and its last position.  Summaries are merged
  along the card's blocks, beginning with the saved state, which tells each block what
  came before it, and what to save at the end.

The clock of an event is never before that of an earlier one of its card, so a message
that arrives late is judged at its card's latest time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.config import DEFAULT_LIMIT, DEFAULT_VALUE, RuleConfig
from cardsentry.functions.geo import haversine_km
from cardsentry.functions.verdict import high_value, verdict_columns
from cardsentry.operators.layers import Table, is_saved, layers_of, next_version, read_layers, save_layers
from cardsentry.operators.state import KEEP, last_items
from cardsentry.schemas import CARD_STATE
from cardsentry.session import is_written, remove_folder

BLOCK = 1 << 14  # offsets whose events of one card are judged together
BEFORE_ALL = -(2**62)  # block number of the saved state
MOST_BROADCAST = 2000  # offset maps of 4 KB each
MOST_KEY_BYTES = 16 << 20  # of card keys that are broadcast


# ---------------------------------------------------------------- which messages are new


def offsets_of(messages: DataFrame) -> DataFrame:
    """The offsets of some messages, one bit each, in maps of 32,768 per partition."""
    offset = F.col("msg_offset")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(offset)).alias("bits")
    return messages.groupBy(_partition(messages).alias("msg_partition"), F.bitmap_bucket_number(offset).alias("bucket")).agg(bits)


def merged_offsets(*maps: DataFrame) -> DataFrame:
    every = maps[0]
    for more in maps[1:]:
        every = every.unionByName(more)
    return every.groupBy("msg_partition", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def unread(messages: DataFrame, read: DataFrame) -> DataFrame:
    """Messages whose partition and offset are not among those ``read``.

    Copies within ``messages`` stay, and ``read`` may have several maps of one place.  Only maps that the messages touch are compared; as a rule
    few are, and then they are broadcast.
    """
    touched = messages.select(_partition(messages).alias("msg_partition"), F.bitmap_bucket_number("msg_offset").alias("bucket")).distinct()
    read = merged_offsets(read.join(touched, ["msg_partition", "bucket"], "left_semi"))
    few = read.select("bucket").limit(MOST_BROADCAST + 1).count()
    if not few:
        return messages
    position = F.bitmap_bit_position("msg_offset")
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.getbit(byte, (position % 8).cast("int")) == 1
    maps = read.select(F.col("msg_partition").alias("_p"), F.col("bucket").alias("_b"), F.col("bits").alias("_bits"))
    on = (_partition(messages) == F.col("_p")) & (F.bitmap_bucket_number("msg_offset") == F.col("_b"))
    joined = messages.join(F.broadcast(maps) if few <= MOST_BROADCAST else maps, on, "left")
    return joined.where(F.col("_bits").isNull() | ~known).drop("_p", "_b", "_bits")


def _partition(messages: DataFrame) -> Column:
    return F.col("msg_partition") if "msg_partition" in messages.columns else F.lit(0)


# ---------------------------------------------------------------- what came before each event


def within_blocks(events: DataFrame, clock: Column, keep: int, block: int = BLOCK) -> DataFrame:
    """Adds each event's history inside its block; copies of an event are removed.

    ``_clocks`` holds the clocks up to this event, ``keep`` earlier ones at most.  ``_place``
    is the last position before it.  ``_ends`` marks the last event of a block, whose
    ``_last_place`` is the block's last position.
    """
    identity = [c for c in ("msg_offset", "msg_partition") if c in events.columns]
    part = ["card_key", "_block"]
    x = events.withColumns({"_block": F.floor(F.col("msg_offset") / block).cast("long"), "_t": clock})
    x = x.repartition(*part).dropDuplicates([*part, *identity])
    w = Window.partitionBy(*part).orderBy(*identity)
    up_to = w.rowsBetween(Window.unboundedPreceding, 0)
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    x = x.withColumn("_t", F.max("_t").over(up_to))
    place = F.when(located, F.struct(F.col("_t").alias("t"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    return x.withColumns(
        {
            "_clocks": F.collect_list("_t").over(w.rowsBetween(-keep, 0)),
            "_place": F.last(place, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
            "_last_place": F.last(place, ignorenulls=True).over(up_to),
            "_ends": F.lead(F.lit(True)).over(w).isNull(),
        }
    )


def _later(place: Column, floor: Column) -> Column:
    """A position whose clock is not before ``floor``."""
    return F.when(place.isNotNull(), F.struct(F.greatest(place["t"], floor).alias("t"), place["lat"].alias("lat"), place["lon"].alias("lon")))


def linked_blocks(history: DataFrame, saved: DataFrame, keep: int) -> DataFrame:
    """One row per block and saved card: what came before it (``_floor, _before, _from``) and the state after it."""
    own = history.where("_ends").select("card_key", "_block", F.col("_t").alias("top"), last_items(F.col("_clocks"), keep).alias("clocks"), F.col("_last_place").alias("place"))
    seeds = saved.select(
        "card_key",
        F.lit(BEFORE_ALL).cast("long").alias("_block"),
        F.col("latest_ts_ms").alias("top"),
        F.transform(F.split("recent_ts_ms", ","), lambda x: x.try_cast("long")).alias("clocks"),
        F.when(F.col("last_loc_ts_ms").isNotNull(), F.struct(F.col("last_loc_ts_ms").alias("t"), F.col("last_lat").alias("lat"), F.col("last_lon").alias("lon"))).alias("place"),
    )
    w = Window.partitionBy("card_key").orderBy("_block")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    x = own.unionByName(seeds).withColumn("_floor", F.max("top").over(before))
    x = x.withColumns({"clocks": F.transform("clocks", lambda t: F.greatest(t, F.col("_floor"))), "place": _later(F.col("place"), F.col("_floor"))})
    # Every block has an event, so the last ``keep`` clocks lie in the last ``keep`` blocks.
    x = x.withColumns(
        {
            "_before": last_items(F.flatten(F.collect_list("clocks").over(w.rowsBetween(-keep, -1))), keep),
            "_from": F.last("place", ignorenulls=True).over(before),
            "last": F.lead(F.lit(True)).over(w).isNull(),
        }
    )
    return x.withColumns({"top": F.greatest("top", "_floor"), "clocks": last_items(F.concat("_before", "clocks"), keep), "place": F.coalesce("place", "_from")})


def card_states(links: DataFrame) -> DataFrame:
    """The state of each card after its last block, as the next run needs it."""
    return links.where("last").select(
        "card_key",
        F.array_join(F.transform("clocks", lambda t: t.cast("string")), ",").alias("recent_ts_ms"),
        F.col("place.lat").alias("last_lat"),
        F.col("place.lon").alias("last_lon"),
        F.col("place.t").alias("last_loc_ts_ms"),
        F.col("top").alias("latest_ts_ms"),
    )


def judged(history: DataFrame, links: DataFrame, cfg: RuleConfig) -> DataFrame:
    """Adds ``clock_ms, frequent, distance_km, location_change`` to the events of :func:`within_blocks`."""
    carried = links.where(F.col("_block") != BEFORE_ALL).select("card_key", "_block", "_floor", "_before", "_from")
    x = history.join(carried, ["card_key", "_block"], "left").withColumn("clock_ms", F.greatest("_t", "_floor"))
    frequent = F.lit(False)
    if cfg.freq_on:
        back = cfg.freq_threshold - 1  # the event so many places back must lie in the window
        here = F.size("_clocks") - 1
        earlier = F.when(here >= back, F.greatest(F.get("_clocks", here - back), "_floor")).otherwise(F.get("_before", F.size("_before") - (back - here)))
        frequent = F.coalesce(earlier >= F.col("clock_ms") - cfg.freq_window_ms, F.lit(False))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    x = x.withColumns({"frequent": frequent, "_from": F.when(located, F.coalesce(_later(F.col("_place"), F.col("_floor")), F.col("_from")))})
    came = F.col("_from")
    x = x.withColumn("distance_km", F.when(came.isNotNull(), haversine_km(came["lat"], came["lon"], F.col("latitude"), F.col("longitude"))))
    far = F.lit(False)
    if cfg.loc_on:
        km = F.col("distance_km")
        far = F.coalesce((F.col("clock_ms") - came["t"] <= cfg.loc_window_ms) & ~F.isnan(km) & (km >= float(cfg.loc_distance_km)), F.lit(False))
    return x.withColumn("location_change", far).drop(*(c for c in x.columns if c.startswith("_")))


def with_verdict(rules: DataFrame) -> DataFrame:
    """Adds ``high_value``, the verdict and the scoring time to events with the other two flags."""
    value, limit = F.coalesce("transaction_value", F.lit(DEFAULT_VALUE)), F.coalesce("spending_limit", F.lit(DEFAULT_LIMIT))
    flagged = rules.withColumn("high_value", high_value(value, limit))
    verdict = verdict_columns(F.col("high_value"), F.col("frequent"), F.col("location_change"))
    return flagged.withColumns({**verdict, "proc_ts_ms": F.unix_millis(F.current_timestamp())})


# ---------------------------------------------------------------- runs


def newest(cards: DataFrame) -> DataFrame:
    """The latest state of each card."""
    state = F.struct(*(c for c in cards.columns if c != "card_key"))
    return cards.groupBy("card_key").agg(F.max_by(state, "version").alias("_state")).select("card_key", "_state.*")


CARDS = Table(T.StructType([*CARD_STATE.fields, T.StructField("version", T.LongType())]), newest)
OFFSETS = Table("msg_partition int, bucket bigint, bits binary", merged_offsets)


def states_of(history: DataFrame, cards: DataFrame) -> DataFrame:
    """The latest states of those cards that have events in ``history``; others are read past, not shuffled."""
    keys = history.where("_ends").select("card_key").distinct()
    size = keys.agg(F.sum(F.octet_length("card_key") + 16)).first()[0] or 0
    return newest(cards.join(F.broadcast(keys) if size <= MOST_KEY_BYTES else keys, "card_key", "left_semi"))


def score_new_messages(
    messages: DataFrame,
    to_events: Callable[[DataFrame], DataFrame],
    before: str | None,
    after: str,
    scored_path: str,
    cfg: RuleConfig,
    clock: str = "arrival",
    block: int = BLOCK,
) -> None:
    """Score the messages not yet read by earlier runs; write them, then the state after them.

    ``before`` and ``after`` are the state folders of the last run and this one.  ``to_events``
    decodes messages.  ``clock`` is ``arrival`` (broker time), ``event`` (producer time) or
    ``processing`` (the time of the run).  A run that was cut short is repeated from what it
    has written in full; a finished one is not repeated.
    """
    spark, keep = messages.sparkSession, max(KEEP, cfg.freq_threshold - 1)
    if is_saved(spark, after):
        return
    layers = layers_of(spark, before)
    if not is_written(spark, f"{after}/history"):
        times = {"arrival": F.unix_millis("msg_ts"), "event": F.col("producer_ts_ms"), "processing": F.unix_millis(F.current_timestamp())}
        new = unread(messages, read_layers(spark, layers, "offsets", OFFSETS)) if layers else messages
        within_blocks(to_events(new), times[clock], keep, block).write.mode("overwrite").parquet(f"{after}/history")
    history = spark.read.parquet(f"{after}/history")
    cards = states_of(history, read_layers(spark, layers, "cards", CARDS))
    linked_blocks(history, cards, keep).write.mode("overwrite").parquet(f"{after}/links")
    links = spark.read.parquet(f"{after}/links")
    if not is_written(spark, scored_path):
        with_verdict(judged(history, links, cfg)).write.mode("overwrite").parquet(scored_path)
    card_states(links).withColumn("version", F.lit(next_version(layers)).cast("long")).write.mode("overwrite").parquet(f"{after}/changed/cards")
    offsets_of(messages).write.mode("overwrite").parquet(f"{after}/changed/offsets")
    save_layers(spark, layers, after, {"cards": CARDS, "offsets": OFFSETS})
    for name in ("history", "links"):
        remove_folder(spark, f"{after}/{name}")
