"""Deduplicate chat logs and render them as training text, using only built-in DataFrame functions.

A chat service logs the full history with every request, so most logged conversations are prefixes
of a later one. Each turn gets a rolling hash of the conversation up to that turn. An anti-join
drops conversations whose final hash matches the hash of any non-final turn. Turns are shuffled as
digests until the remaining conversations are rendered.

Conversations are hashed and rendered in parts with a bounded number of turns, so even a very long
conversation is distributed across tasks.

Turns have `conv_id`, `turn`, `role` and `text`. Only the relative order of `turn` values matters.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    floor,
    isnull,
    lead,
    length,
    lit,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from txlens.operators.joins import join_on
from txlens.operators.scans import WindowAggregate, scan_by_range
from txlens.sources.scratch import ScratchTables

UNKNOWN_ROLE = "unknown"
PART_TURNS = 4096
_PART_KEY = ["conv_id", "part"]
_DIGEST_BYTES = 16
_HASH_LANES = ("high", "low")
_LANE_HEX_DIGITS = 15


@dataclass(frozen=True)
class Template:
    """Delimiters before the role, between role and text, and after the text. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    divider: str = "\n"
    closing: str = "<|im_end|>\n"

    def render(self) -> Column:
        """Render one turn from the `role` and `text` columns."""
        opening, divider, closing = map(lit, (self.opening, self.divider, self.closing))
        return concat(opening, "role", divider, "text", closing)


def _digest() -> Column:
    hex_digest = sha2(concat_ws(":", length("role"), "role", "text"), 256)
    return substring(unhex(hex_digest), 1, _DIGEST_BYTES).alias("digest")


def _turn_order() -> list[Column]:
    return [isnull("turn"), col("turn"), col("digest")]


def _split_into_parts(
    turns: DataFrame, turns_per_part: int, scratch: ScratchTables
) -> DataFrame:
    """Assign each turn to a `part` of at most `turns_per_part` rows, and add `is_last_part`.

    Most conversations fit in a single part, so only longer ones are sorted and split.
    """
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    filled = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turn_counts = filled.groupBy("conv_id").count()
    long_conv_ids = scratch.save(
        turn_counts.filter(col("count") > turns_per_part).select("conv_id")
    )
    short_convs, long_convs = (
        join_on(filled, long_conv_ids, ["conv_id"], how) for how in ("anti", "semi")
    )

    count_aggs = {
        "place": WindowAggregate(F.sum, lit(1)),
        "length": WindowAggregate(F.sum, lit(1), "whole_key"),
    }
    deduplicated = long_convs.distinct().select("*", _digest())
    numbered = scan_by_range(deduplicated, ["conv_id"], _turn_order(), **count_aggs)
    part, last_part = (floor((col(name) - 1) / turns_per_part) for name in count_aggs)
    multi_part = numbered.withColumns({"part": part, "is_last_part": part == last_part})
    single_part = short_convs.withColumns({"part": lit(0), "is_last_part": lit(True)})
    return single_part.union(scratch.save(multi_part.select(single_part.columns)))


def _with_rolling_hashes(parts: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each distinct turn's 1-based `position`, `is_last` flag and per-part rolling hash.

    The rolling hash is a cumulative XOR of 120 bits of the SHA-256 of each turn and its position.
    """
    part_window = Window.partitionBy(_PART_KEY).orderBy(*_turn_order())
    running_window = part_window.rowsBetween(Window.unboundedPreceding, 0)
    position = col("part") * turns_per_part + row_number().over(part_window)
    is_last = col("is_last_part") & lead("digest").over(part_window).isNull()

    def compute_lane_hash(lane_index: int) -> Column:
        hex_digits = substring(
            "own", 1 + lane_index * _LANE_HEX_DIGITS, _LANE_HEX_DIGITS
        )
        return bit_xor(conv(hex_digits, 16, 10).cast("long")).over(running_window)

    return (
        parts.select(*_PART_KEY, "is_last_part", "turn", _digest())
        .repartition(*_PART_KEY)
        .distinct()
        .withColumns({"position": position, "is_last": is_last})
        .withColumn("own", sha2(concat_ws(":", "position", F.hex("digest")), 256))
        .withColumns(
            {lane: compute_lane_hash(index) for index, lane in enumerate(_HASH_LANES)}
        )
        .select(*_PART_KEY, "position", "is_last", *_HASH_LANES)
    )


def _prefix_hashes(
    hashed_turns: DataFrame, turns_per_part: int, scratch: ScratchTables
) -> DataFrame:
    """Compute each turn's `prefix` by combining its rolling hash with those of all earlier parts."""
    running_window = Window.partitionBy("conv_id").orderBy("part")
    carry_hashes = hashed_turns.filter(
        (col("position") % turns_per_part == 0) & ~col("is_last")
    ).select(
        "conv_id",
        struct(
            *(bit_xor(lane).over(running_window).alias(lane) for lane in _HASH_LANES)
        ).alias("carry"),
        (col("part") + 1).alias("part"),
    )
    lanes = [
        col(lane).bitwiseXOR(coalesce(f"carry.{lane}", lit(0))).alias(lane)
        for lane in _HASH_LANES
    ]
    with_carry = join_on(hashed_turns, scratch.save(carry_hashes), _PART_KEY, "left")
    return with_carry.select(
        "conv_id", "position", "is_last", struct(*lanes).alias("prefix")
    )


def _maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return `conv_id`, `n_turns` and `copies`, excluding strict prefixes of other conversations.

    Both sides of the anti-join have one row per hash, so common prefixes do not cause skew.
    """
    by_final_hash = prefixes.filter("is_last").groupBy("prefix")
    deduplicated = by_final_hash.agg(F.max("conv_id"), F.max("position"), count("*"))
    strict_prefixes = prefixes.filter(~col("is_last")).select("prefix").distinct()
    maximal = deduplicated.join(strict_prefixes, "prefix", "anti").drop("prefix")
    return maximal.toDF("conv_id", "n_turns", "copies")


def _render_parts(
    parts: DataFrame, selected_parts: DataFrame, template: Template
) -> DataFrame:
    """Render the `text` of each selected part. The join and the aggregation share one shuffle."""
    join_key = struct(*_PART_KEY).alias("key")
    turns = parts.select(join_key, "turn", "role", "text")
    selected_turns = turns.join(
        selected_parts.select(join_key, "n_turns", "copies"), "key"
    ).select("*", _digest())
    rendered_turns = collect_set(
        struct(*_turn_order(), template.render().alias("line"))
    )
    text = concat_ws("", sort_array(rendered_turns)["line"]).alias("text")
    rendered_parts = selected_turns.groupBy("key", "n_turns", "copies").agg(text)
    return rendered_parts.select("key.*", "n_turns", "copies", "text")


def format_chats(
    turns: DataFrame, template: Template = Template(), turns_per_part: int = PART_TURNS
) -> DataFrame:
    """Return `conv_id`, `n_turns` and rendered `text`, dropping prefixes of longer conversations.

    Identical conversations are deduplicated to the largest id and counted in `copies`.
    Conversations longer than `turns_per_part` span multiple rows, numbered by `part` from 0, so
    that no task collects an unbounded conversation. A null role renders as `unknown` and null text
    as an empty string; text is otherwise copied verbatim. Duplicate rows count once. Turns with a
    null `turn` sort last, and ties are broken by digest. Turns with a null `conv_id` form a single
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    scratch = ScratchTables(turns.sparkSession, "chats")
    parts = _split_into_parts(turns, turns_per_part, scratch)
    hashed_turns = scratch.save(_with_rolling_hashes(parts, turns_per_part))
    prefixes = _prefix_hashes(hashed_turns, turns_per_part, scratch)
    maximal = scratch.replace(hashed_turns, _maximal_conversations(prefixes))
    part_indices = explode(
        sequence(lit(0), floor((col("n_turns") - 1) / turns_per_part))
    )
    return _render_parts(parts, maximal.withColumn("part", part_indices), template)
