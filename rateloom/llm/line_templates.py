"""Boilerplate line removal by log template mining, using only Spark expressions.

The parse tree follows Drain (He et al., 2017). Tokens containing a digit are masked, and each line
is routed to a leaf by its token count and then its leading tokens. Drain clusters a leaf's lines
sequentially. Here they are aggregated all at once, so neither their order nor their number matters.
Each token is a field. A line's rarest fields within its leaf are treated as variables, and the rest
form its template. That alone does not group lines that vary at different positions, so lines that
share rare fields are also compared to a consensus template built by voting on each position.

Texts are shuffled once, to join with the line numbers to drop. All other steps operate on hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    element_at,
    explode,
    get,
    greatest,
    isnull,
    lit,
    md5,
    mode,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from rateloom.functions.binding import bind_once
from rateloom.llm.expressions import indices, tokenize
from rateloom.operators.joins import lookup_join
from rateloom.sources.scratch import materialize

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9]++(?!\S)"
_WILDCARD = "<*>"


def drop_recurring_lines(
    docs: DataFrame,
    *,
    min_documents: int = 5,
    min_documents_if_long: int = 2,
    short_tokens: int = 50,
    leading_tokens: int = 2,
    similarity: float = 0.7,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` texts.

    Lines longer than ``short_tokens`` tokens are unlikely to repeat by chance, so their templates
    only need to occur in ``min_documents_if_long`` texts.

    Texts are split on line feeds. Lines that share a template have the same token count and
    ``leading_tokens``, and match it in at least ``similarity`` of their tokens. Identical texts
    count once, so that duplicates do not erase each other. With ``keep_first``, a line is kept if
    its text has the lowest ``doc_id`` for every recurring template that the line matches.

    Adds ``n_lines`` and ``dropped_lines`` (zero-based line numbers), replacing existing columns of
    those names. All rows and all other columns pass through. Blank lines are always kept, a line
    of only numbers matches only identical lines, and a null text stays null and has no lines.
    """
    long_threshold = when(
        size("tokens") > short_tokens, min(min_documents_if_long, min_documents)
    )
    lines = _candidate_lines(
        docs, leading_tokens, long_threshold.otherwise(min_documents)
    )
    lines = materialize(
        lookup_join(lines.drop("fields"), _mine_templates(lines, similarity), "shape")
    )
    lines = lines.withColumn("template", explode("templates")).drop("templates")
    recurring = lines.groupBy("template", "min_texts").agg(
        count_distinct("text_key").alias("texts"),
        F.min(struct(isnull("doc_id"), "doc_id", "text_key"))["text_key"].alias(
            "first_text"
        ),
    )
    recurring = recurring.filter("texts >= min_texts").select("template", "first_text")
    lines_to_drop = lookup_join(lines, recurring, "template")
    if keep_first:
        lines_to_drop = lines_to_drop.filter("text_key != first_text")
    line_numbers = sort_array(collect_set("line_no")).alias("dropped")
    return _remove_lines(docs, lines_to_drop.groupBy("text_key").agg(line_numbers))


def _text_key() -> Column:
    return unhex(md5("text")).alias("text_key")


def _candidate_lines(
    docs: DataFrame, leading_tokens: int, min_texts: Column
) -> DataFrame:
    """Return the lines of deduplicated texts, pruning leaves too small for a recurring template.

    ``min_texts`` is an expression over a line's ``tokens`` that gives the minimum number of texts
    in which its template must occur.
    """
    lines = docs.select("doc_id", "text", _text_key()).select(
        "doc_id", "text_key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    tokens = col("tokens")
    parsed = materialize(
        lines.withColumn("tokens", _tokenize_line(col("line"))).select(
            "doc_id",
            "text_key",
            "line_no",
            xxhash64(size(tokens), F.slice(tokens, 1, leading_tokens)).alias("leaf"),
            min_texts.alias("min_texts"),
            transform(tokens, lambda token: F.hash(token)).alias("fields"),
        )
    )
    frequent_leaves = (
        parsed.groupBy("leaf", "min_texts")
        .count()
        .filter("count >= min_texts")
        .select("leaf")
    )
    candidates = lookup_join(
        parsed.filter(size("fields") > 0), frequent_leaves, "leaf", "left_semi"
    )
    by_line = candidates.groupBy("text_key", "line_no", "leaf", "min_texts", "fields")
    candidates = by_line.agg(F.min("doc_id").alias("doc_id"))
    return materialize(candidates.withColumn("shape", xxhash64("leaf", "fields")))


def _tokenize_line(line: Column) -> Column:
    """Tokenize a line, masking tokens that contain a digit unless all of them do.

    Most lines have no digits and only single spaces, so they take a fast path with a plain split.
    """
    space = lit(" ")
    is_plain = ~(line.rlike(r"[0-9\t-\r]") | concat(space, line, space).contains("  "))
    masked = regexp_replace(line, _TOKEN_WITH_DIGIT, _WILDCARD)
    normalized = when(line.rlike(_TOKEN_WITHOUT_DIGIT), masked).otherwise(line)
    return when(is_plain, split(line, " ")).otherwise(tokenize(normalized))


def _mine_templates(lines: DataFrame, similarity: float) -> DataFrame:
    """Return the ``templates`` that each ``shape`` matches, excluding shapes that cannot recur."""
    min_matches = greatest(ceil(F.round(size("fields") * similarity, 9)), lit(1)).cast(
        "int"
    )
    # A field is constant only if its support exceeds half of the recurrence threshold.
    min_support = (col("min_texts") / 2).cast("int") + 1
    shapes = lines.groupBy(
        "shape", "leaf", min_support.alias("quorum"), "fields"
    ).count()
    shapes = materialize(shapes.withColumn("needed", min_matches))
    ranked = materialize(_rank_fields_by_support(shapes))
    matches = ranked.select("shape", "template").union(
        _match_consensus_templates(shapes, ranked)
    )
    return matches.groupBy("shape").agg(collect_set("template").alias("templates"))


def _rank_fields_by_support(shapes: DataFrame) -> DataFrame:
    """Return each shape's ``template`` (its highest-support fields, including ties) and ``polls``.

    A poll is a voting group. Each field belongs to the group keyed by the lowest shape containing
    it. A line votes in the most common group among its fields and in the groups of its rarest
    fields. It uses one more rare field than the number allowed to vary, so any template that it
    matches contains at least one of them.
    """
    cells = shapes.select("*", posexplode("fields").alias("place", "field"))
    cells = cells.withColumn("cell", xxhash64("leaf", "place", "field"))
    supports = cells.groupBy("cell", "quorum").agg(
        F.sum("count").alias("support"), F.min("shape").alias("poll")
    )
    supports = materialize(supports.filter("support >= quorum").drop("quorum"))
    frequent_cells = lookup_join(
        cells.select("shape", "needed", "cell"), supports, "cell"
    )
    by_support_desc = sort_array(
        collect_list(struct("support", "cell", "poll")), asc=False
    )
    ranked = frequent_cells.groupBy("shape", "needed").agg(
        by_support_desc.alias("ranked"),
        mode("poll", deterministic=True).alias("main_poll"),
    )
    min_matches = col("needed")
    constant_cells = bind_once(
        element_at("ranked", min_matches)["support"],
        lambda cutoff: F.filter("ranked", lambda cell: cell["support"] >= cutoff),
    )
    rare_field_groups = F.slice("ranked.poll", min_matches, size("ranked"))
    return ranked.filter(size("ranked") >= min_matches).select(
        "shape",
        xxhash64(constant_cells["cell"]).alias("template"),
        array_union(rare_field_groups, array("main_poll")).alias("polls"),
    )


def _match_consensus_templates(shapes: DataFrame, ranked: DataFrame) -> DataFrame:
    """Pair each ``shape`` with every consensus ``template`` it matches among its voting groups."""
    members = lookup_join(shapes, ranked.select("shape", "polls"), "shape")
    members = materialize(members).withColumn("poll", explode("polls"))
    cells = members.select("*", posexplode("fields").alias("place", "field"))
    votes = cells.groupBy("poll", "quorum", "place", "field").agg(
        F.sum("count").alias("votes"), F.min("shape").alias("proposer")
    )
    top_fields = (
        votes.filter("votes >= quorum")
        .groupBy("poll", "place")
        .agg(
            # Break ties toward the same line at every position, to avoid blending two lines into one.
            F.max(struct("votes", "proposer", "field"))["field"].alias("field")
        )
    )
    consensus = top_fields.groupBy("poll").agg(
        collect_list(struct("place", "field")).alias("won")
    )
    shared_fields = F.filter(
        "won", lambda cell: get("fields", cell["place"]) == cell["field"]
    )
    matches = lookup_join(members, consensus, "poll").filter(
        size(shared_fields) >= col("needed")
    )
    return matches.select("shape", col("poll").alias("template"))


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    keyed = docs.select(struct("*").alias("row"), _text_key())
    keyed = lookup_join(keyed, lines_to_drop, "text_key", "left")
    text = col("row.text")
    drop_indices = col("dropped")

    def rebuild_text(lines: Column) -> Column:
        keep_indices = array_except(indices(size(lines)), drop_indices)
        return array_join(transform(keep_indices, lambda i: lines[i]), "\n")

    updates = {
        "text": when(drop_indices.isNull(), text).otherwise(
            bind_once(split(text, "\n"), rebuild_text)
        ),
        "n_lines": coalesce(array_size(split(text, "\n")), lit(0)),
        "dropped_lines": coalesce(drop_indices, array()),
    }
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return keyed.select(row.alias("row")).select("row.*")
