"""Build search result pages from phrase hits: top documents, facets, snippets and next-word suggestions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, expr, lit, split, struct

from wordspan.functions import text
from wordspan.operators.phrase_set import PhraseSet
from wordspan.operators.text_search import find_matches
from wordspan.scaling.joins import Lookup
from wordspan.scaling.ordering import top_n_per_group
from wordspan.scaling.workspace import materialize

# Splits text before every token except the first, so that element N is token N plus its trailing whitespace.
_TOKEN_START_PATTERN = r"(?<=\s)(?=\S)"


def top_phrase_hits(
    documents: DataFrame, queries: DataFrame, page_size: int = 10
) -> DataFrame:
    """Return each query's top documents by match count, with ``total_docs`` counting all matching documents."""
    phrases = PhraseSet.of(queries)
    hits = materialize(
        find_matches(documents, phrases)
        .groupBy("doc_id", "phrase")
        .agg(expr("int(count(*)) AS match_count"), expr("min(pos) AS first_pos"))
    )
    totals = phrases.table.derive(
        hits.groupBy("phrase").agg(expr("count(*) AS total_docs"))
    )
    top_hits = top_n_per_group(
        hits, ["phrase"], [desc("match_count"), "doc_id"], page_size, "hit_rank"
    )
    return phrases.answer(
        totals.join(top_hits, "phrase").select(
            "phrase", "hit_rank", "doc_id", "match_count", "first_pos", "total_docs"
        )
    )


def facet_hits(
    documents: DataFrame, queries: DataFrame, facets: Mapping[str, Column]
) -> DataFrame:
    """Count each query's documents and matches per facet value, with overall totals under the facet ``all``."""
    facet_cols = {**facets, "all": lit(None)}
    labels = array(
        *(
            struct(lit(name).alias("facet"), value.cast("string").alias("facet_value"))
            for name, value in facet_cols.items()
        )
    )
    phrases = PhraseSet.of(queries)
    matches = find_matches(
        documents.select("doc_id", "body", labels.alias("labels")), phrases
    )
    return phrases.answer(
        matches.groupBy("doc_id", "phrase", "labels")
        .count()
        .selectExpr("phrase", "count", "inline_outer(labels)")
        .groupBy("phrase", "facet", "facet_value")
        .agg(expr("count(*) AS doc_count"), expr("sum(count) AS match_count"))
    )


def suggest_next_word(
    documents: DataFrame, queries: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the words that most often follow each query's matches, with their ``occurrences`` and ``doc_count``."""
    phrases = PhraseSet.of(queries)
    next_word_counts = (
        find_matches(documents, phrases, lookahead=1)
        .selectExpr("doc_id", "phrase", "get(following, 0) AS next_word")
        .filter("next_word != ''")
        .groupBy("doc_id", "phrase", "next_word")
        .count()
        .groupBy("phrase", "next_word")
        .agg(expr("sum(count) AS occurrences"), expr("count(*) AS doc_count"))
    )
    top_words = top_n_per_group(
        next_word_counts,
        ["phrase"],
        [desc("occurrences"), "next_word"],
        limit,
        "suggestion_rank",
    )
    return phrases.answer(
        top_words.select(
            "phrase", "suggestion_rank", "next_word", "occurrences", "doc_count"
        )
    )


def hit_snippets(
    documents: DataFrame, queries: DataFrame, context: int = 5
) -> DataFrame:
    """Return every match with its ``char_offset``, ``line_number`` and a ``snippet`` of the original text.

    The snippet includes ``context`` tokens on each side. Offsets and line numbers are running totals over the
    text between consecutive matches, so a long document is scanned once rather than once per match.
    """
    phrases = PhraseSet.of(queries)
    matches = materialize(
        find_matches(documents, phrases)
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(struct(pos, length, phrase))) AS matches"))
    )
    matched_docs = Lookup.of(matches.select("doc_id")).join_sparse(
        documents, "doc_id", "left_semi"
    )
    tokenized_docs = matches.join(matched_docs.hint("merge"), "doc_id").select(
        "doc_id",
        "matches",
        text.tokens("body").alias("tokens"),
        split("body", _TOKEN_START_PATTERN).alias("pieces"),
    )
    prev_pos_sql = "coalesce(get(matches, i - 1).pos, 0)"
    start_sql = f"greatest(match.pos - {context}, 0)"
    snippet_tokens_sql = f"slice(tokens, {start_sql} + 1, match.pos + match.length + {context} - {start_sql})"
    snippets = tokenized_docs.selectExpr(
        "doc_id",
        f"""inline(transform(matches, (match, i) -> struct(
                match.phrase AS phrase,
                match.pos AS pos,
                concat_ws('', slice(pieces, {prev_pos_sql} + 1, match.pos - {prev_pos_sql})) AS skipped,
                ltrim(concat_ws(' ', {snippet_tokens_sql})) AS snippet)))""",
    ).selectExpr(
        "doc_id",
        "phrase",
        "pos",
        "snippet",
        "length(skipped) AS chars",
        r"octet_length(skipped) - octet_length(replace(skipped, '\n')) AS line_feeds",
    )
    cumulative_window = Window.partitionBy("doc_id").orderBy("pos")
    return phrases.answer(
        snippets.select(
            "phrase",
            "doc_id",
            "pos",
            F.sum("chars").over(cumulative_window).cast("int").alias("char_offset"),
            (F.sum("line_feeds").over(cumulative_window) + 1)
            .cast("int")
            .alias("line_number"),
            "snippet",
        )
    )
