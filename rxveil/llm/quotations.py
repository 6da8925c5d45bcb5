"""Reconstruct clean conversations from threads in which replies quote earlier messages.

A line's quote level is its number of leading '>' markers, outside of code. The text at each level
is split into sentences (passages), both within lines and across line breaks, so a quote still
matches after being shortened or rewrapped. Passages are normalised, hashed and joined to the latest
earlier message in the conversation that contains them unquoted. This identifies each message's
parent, and the resulting reply tree determines the order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxveil.functions.binding import let
from rxveil.functions.text import normalize_text, or_empty
from rxveil.llm.corpus import SPACES
from rxveil.llm.expressions import count_where
from rxveil.llm.reply_trees import depth_first_order
from rxveil.operators.joins import lookup_join
from rxveil.operators.ordering import number_rows
from rxveil.sources.scratch import stage_as_parquet

# A fenced code block counts as one line, up to its closing fence or the end of the text.
FENCED = r" {0,3}(`{3,}+(?![^\n]*`)|~{3,}+).*?(?:\n {0,3}\2[`~]*+[ \t\r]*+(?=\n|\z)|\z)"
LINE = rf"(?s)\n({FENCED}|[^\n]*+)"
# Lines that start with '>=' or are indented as code are not quotes.
QUOTE_MARKS = r"\A {0,3}(?:>++(?!=)[ \t]*+)++"
SENTENCE_END = r"(?<=[.!?…]) |(?<=[。！？])|\n"
ATTRIBUTION = r"\b(wrote|writes|said):\s*\z"
# Quotes are matched in chunks of this many messages to bound window partitions in long threads.
STRETCH_MESSAGES = 4096
# Format that ``render_conversations`` applies to each message's role and text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Put ``conv_id``, ``turn``, ``role`` and ``text`` rows into reply order and strip quotes.

    Adds each message's zero-based ``position`` and ``depth`` in its conversation, its parent's
    turn as ``reply_to``, the ``quote_level`` that identified the parent, and ``n_quoted_lines``.
    Messages are ordered depth-first, with the oldest reply first.

    A message's parent is the earlier message it quotes at the lowest quote level. Ties go to the
    message with the most quoted text, then to the latest. If no quote matches, the parent is the
    previous message and the level is null. Quoted lines are removed whether or not they match a
    source, along with attribution lines such as 'Ann wrote:'. Code is always preserved.

    Null texts are treated as empty, null roles stay null, and null turns sort last. Equal turns
    are ordered by a digest. Rows are deduplicated, rows with a null ``conv_id`` are dropped, other
    columns are ignored, and empty input returns an empty result. Texts and conversations may have
    any length.
    """
    messages = _with_message_ids(messages)
    hashed = messages.select(
        "conv_id", "turn", "message_id", _extract_passages("text").alias("passages")
    )
    hashed = stage_as_parquet(hashed.dropDuplicates(["message_id"]), "passages")
    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "message_id"]
    numbered = number_rows(hashed, sort_keys, "node").rows
    replies = stage_as_parquet(_with_parents(numbered), "replies")

    positions = depth_first_order(replies)
    parents = replies.selectExpr("node AS parent", "turn AS reply_to")
    threaded = lookup_join(replies, parents, "parent", "left", spread="node").join(
        positions, "node", "left"
    )
    return (
        messages.select("message_id", "role", F.inline(F.array(_strip_quotes("text"))))
        .dropDuplicates(["message_id"])
        .join(threaded, "message_id")
        .select(
            "conv_id",
            "position",
            "depth",
            "turn",
            "reply_to",
            "quote_level",
            "role",
            "text",
            "n_quoted_lines",
        )
    )


def render_conversations(
    threaded: DataFrame, template: str = CHAT_TEMPLATE, messages_per_part: int = 512
) -> DataFrame:
    """Return ``n_messages`` and the chat-formatted ``text`` for each ``conv_id`` and ``part``.

    Long conversations are split into multiple parts to bound the row size.
    """
    formatted = F.format_string(template, or_empty("role"), "text").alias("spoken")
    sorted_messages = F.sort_array(F.collect_list(F.struct("position", formatted)))
    part = F.expr(f"position div {messages_per_part:d}").alias("part")
    return threaded.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.array_join(sorted_messages["spoken"], "").alias("text"),
    )


def _with_message_ids(messages: DataFrame) -> DataFrame:
    valid_messages = messages.where(F.isnotnull("conv_id")).select(
        "conv_id", "turn", "role", or_empty("text").alias("text")
    )
    digest = F.sha2(F.to_json(F.struct(*valid_messages.columns)), 256)
    return valid_messages.withColumn("message_id", F.unhex(F.substring(digest, 1, 32)))


def _parse_lines(text: str) -> Column:
    """Return each ``line`` with its quote ``level`` and its ``body`` without quote markers."""

    def parse(line: Column, prefix: Column) -> Column:
        level = F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))
        body = F.substr(line, F.length(prefix) + 1)
        return F.struct(line.alias("line"), level.alias("level"), body.alias("body"))

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(LINE), 1),
        lambda line: let(
            F.regexp_extract(line, QUOTE_MARKS, 0), lambda prefix: parse(line, prefix)
        ),
    )


def _extract_passages(text: str) -> Column:
    """Return each distinct passage's ``level``, ``hash`` and ``length``. Level 0 is unquoted."""

    def extract_level(lines: Column, level: Column) -> Column:
        def hash_passage(passage: Column) -> Column:
            hashed = F.xxhash64(passage).alias("hash")
            length = F.length(passage).alias("length")
            return F.struct(level.alias("level"), hashed, length)

        def extract_sentences(bodies: Column) -> Column:
            splits = [
                F.split(F.array_join(bodies, sep), SENTENCE_END) for sep in ("\n", " ")
            ]
            return F.transform(F.array_remove(F.array_union(*splits), ""), hash_passage)

        level_text = F.array_join(
            F.filter(lines, lambda line: line["level"] == level)["body"], "\n"
        )
        bodies = F.transform(
            F.split(level_text, "\n"), lambda body: normalize_text(body)
        )
        return let(F.array_remove(bodies, ""), extract_sentences)

    def extract_all_levels(lines: Column) -> Column:
        levels = F.array_distinct(lines["level"])
        return F.flatten(F.transform(levels, lambda level: extract_level(lines, level)))

    return let(_parse_lines(text), extract_all_levels)


def _strip_quotes(text: str) -> Column:
    """Return the unquoted ``text`` and ``n_quoted_lines``. A text without quotes is unchanged."""

    def strip(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            next_line = F.get(lines, index + 1)
            after_next = F.get(lines, index + 2)
            next_is_blank = F.btrim(next_line["line"], F.lit(SPACES)) == ""
            quote_follows = (
                F.when(next_is_blank, after_next["level"]).otherwise(next_line["level"])
                > 0
            )
            is_attribution = F.coalesce(quote_follows, F.lit(False)) & line[
                "body"
            ].rlike(ATTRIBUTION)
            return (line["level"] == 0) & ~is_attribution

        n_quoted = count_where(lines, lambda line: line["level"] > 0).cast("long")
        unquoted_text = F.btrim(
            F.array_join(F.filter(lines, should_keep)["line"], "\n"), F.lit("\r\n")
        )
        return F.struct(
            F.when(n_quoted > 0, unquoted_text).otherwise(F.col(text)).alias("text"),
            n_quoted.alias("n_quoted_lines"),
        )

    return let(_parse_lines(text), strip)


def _with_parents(numbered: DataFrame) -> DataFrame:
    """Add each message's ``parent``, ``quote_level``, ``root`` and ``tree_size``."""
    trees = numbered.groupBy("conv_id").agg(
        F.min("node").alias("root"), F.count("*").alias("tree_size")
    )
    trees = stage_as_parquet(trees, "trees")
    best_match = F.max(F.struct(-F.col("level"), "length", "source", "level"))
    reply_edges = (
        _find_quote_sources(numbered, trees)
        .groupBy("node", "source", "level")
        .agg(F.sum("length").alias("length"))
        .groupBy("node")
        .agg(
            best_match["source"].alias("source"),
            best_match["level"].alias("quote_level"),
        )
    )
    parent = F.when(
        F.col("node") > F.col("root"), F.coalesce("source", F.col("node") - 1)
    )
    return (
        lookup_join(numbered.drop("passages"), trees, "conv_id", spread="node")
        .join(reply_edges, "node", "left")
        .withColumn("parent", parent)
        .drop("source")
    )


def _find_quote_sources(numbered: DataFrame, trees: DataFrame) -> DataFrame:
    """Match each quoted passage to its ``source``, the latest earlier message with it unquoted."""
    key_cols = ["conv_id", "hash"]
    preceding_frame = (Window.unboundedPreceding, -1)
    source_node = F.when(F.col("level") == 0, F.col("node"))

    def explode_passages(messages: DataFrame) -> DataFrame:
        chunk_id = F.expr(f"node div {STRETCH_MESSAGES}").alias("stretch")
        return messages.select("conv_id", "node", chunk_id, F.inline("passages"))

    chunk_window = (
        Window.partitionBy(*key_cols, "stretch")
        .orderBy("node")
        .rangeBetween(*preceding_frame)
    )
    passages = explode_passages(numbered).withColumn(
        "source", F.max(source_node).over(chunk_window)
    )
    # Only conversations that are long or straddle a chunk boundary span multiple chunks.
    multi_chunk = trees.where(
        F.col("root") % STRETCH_MESSAGES + F.col("tree_size") > STRETCH_MESSAGES
    )
    cross_chunk_window = (
        Window.partitionBy(*key_cols).orderBy("stretch").rowsBetween(*preceding_frame)
    )
    prior_chunk_sources = (
        explode_passages(
            lookup_join(
                numbered,
                stage_as_parquet(multi_chunk, "trees"),
                "conv_id",
                "left_semi",
                "node",
            )
        )
        .groupBy(*key_cols, "stretch")
        .agg(F.max(source_node).alias("carried"))
        .withColumn("carried", F.max("carried").over(cross_chunk_window))
        .where(F.isnotnull("carried"))
    )
    return (
        passages.where("level > 0")
        .join(prior_chunk_sources.hint("merge"), [*key_cols, "stretch"], "left")
        .withColumn("source", F.coalesce("source", "carried"))
        .where(F.isnotnull("source"))
    )
