"""Fuzzy match the market's plant names to registered plants by token overlap.

Names match if their Jaccard similarity is at least 0.5. Many names share a token such as "plant",
so the join uses prefix filtering: tokens are sorted rarest first, and names join only on tokens
early enough in both to reach the threshold. No match is lost, and token sets are deduplicated.
"""

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fleetgen.frames import apply_per_batch
from fleetgen.functions.parsing import plant_id_in_name
from fleetgen.operators.joins import lookup_join, tiled_join
from fleetgen.schemas import STRING, record
from fleetgen.session import materialize

TILE_SIZE = 256


def _jaccard_sql(other_col: str) -> str:
    return f"try_divide(size(array_intersect(words, {other_col})), size(array_union(words, {other_col})))"


def _tokenize(df: DataFrame, text_sql: str) -> DataFrame:
    """Add ``words``: sorted distinct tokens of four or more letters, uppercased and unaccented."""
    decomposed = apply_per_batch(
        df.selectExpr("*", f"upper({text_sql}) AS text"),
        df.columns,
        lambda batch: {
            "text": pc.utf8_normalize(batch["text"], "NFD").combine_chunks()
        },
        record(text=STRING),
    )
    tokens_sql = (
        r"regexp_extract_all(regexp_replace(text, r'\p{M}', ''), r'\p{L}{4,}', 0)"
    )
    return decomposed.selectExpr(
        *df.columns, f"sort_array(array_distinct({tokens_sql})) AS words"
    )


def _explode_prefix_tokens(token_sets: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Explode each ``words`` set into the tokens that could be the rarest it shares with a match.

    A match with ``other_size`` tokens needs an overlap of at least ``(size + other_size) / 3``.
    """
    tokens = token_sets.selectExpr("*", "explode(words) AS word")
    return (
        lookup_join(tokens, frequencies, ["word"], "left")
        .groupBy(*token_sets.columns)
        .agg(
            expr(
                "sort_array(collect_list(struct(nvl(count, 0) AS n, word))).word AS by_rarity"
            )
        )
        .selectExpr("*", "size(words) AS size")
        .selectExpr(
            "*", "explode(sequence(int(ceil(size / 2)), 2 * size)) AS other_size"
        )
        .selectExpr("*", "size + 1 - int(ceil((size + other_size) / 3)) AS n_early")
        .selectExpr(
            *token_sets.columns,
            "size",
            "other_size",
            "explode(slice(by_rarity, 1, n_early)) AS word",
        )
    )


def _find_best_matches(names: DataFrame, plants: DataFrame) -> DataFrame:
    """Return the best ``score`` and the lowest id with that score for each matched token set."""
    registry = plants.groupBy("words").agg(F.min("plant_id").alias("least_id"))
    frequencies = materialize(
        registry.selectExpr("explode(words) AS word").groupBy("word").count()
    )
    keys = ["word", "size", "other_size"]
    left = materialize(
        _explode_prefix_tokens(names.select("words").distinct(), frequencies)
    )
    right = _explode_prefix_tokens(registry, frequencies).selectExpr(
        "words AS plant_words",
        "least_id",
        "word",
        "other_size AS size",
        "size AS other_size",
    )
    right = materialize(right)
    left_counts = left.groupBy(*keys).agg(count("*").alias("n_left"))
    counts = left_counts.join(
        right.groupBy(*keys).agg(count("*").alias("n_right")), keys
    )
    return (
        tiled_join(
            left.join(counts, keys),
            right.join(counts, keys),
            keys,
            "words",
            "least_id",
            TILE_SIZE,
        )
        .selectExpr("*", f"{_jaccard_sql('plant_words')} AS score")
        .filter("score >= 0.5")
        .groupBy("words")
        .agg(
            expr("max(score) AS score"),
            expr("min_by(least_id, struct(-score, least_id)) AS least_id"),
        )
    )


def match_names(feed_rows: DataFrame, plants: DataFrame) -> DataFrame:
    """Match each ``NAME-CODE-ID`` in the feed to the plant with the most similar name, if any.

    Ties prefer the plant with the market id, then the lowest id. A match is ``confirmed`` if the
    plant has the market id, ``conflict`` if another registered plant has it, else ``candidate``.
    """
    feed_names = (
        feed_rows.select("power_plant_name")
        .distinct()
        .withColumn("market_id", plant_id_in_name("power_plant_name"))
        .filter("market_id IS NOT NULL AND power_plant_name LIKE '%-%-%'")
    )
    base_name_sql = r"regexp_replace(power_plant_name, r'-[^-]*+-[0-9]++\z', '')"
    feed_tokens = materialize(_tokenize(feed_names, base_name_sql))
    plant_tokens = materialize(
        _tokenize(plants.select("plant_id", "plant_name"), "plant_name")
    )
    market_id_lookup = plant_tokens.selectExpr(
        "plant_id AS market_id", "words AS claimed_words"
    )
    is_market_id_best = (
        f"claimed_words IS NOT NULL AND {_jaccard_sql('claimed_words')} = score"
    )
    return (
        feed_tokens.join(_find_best_matches(feed_tokens, plant_tokens), "words", "left")
        .join(market_id_lookup, "market_id", "left")
        .selectExpr("*", f"IF({is_market_id_best}, market_id, least_id) AS plant_id")
        .selectExpr(
            "power_plant_name",
            "market_id",
            "plant_id",
            "score",
            """CASE
                WHEN plant_id IS NULL THEN 'unmatched'
                WHEN plant_id = market_id THEN 'confirmed'
                WHEN claimed_words IS NOT NULL THEN 'conflict'
                ELSE 'candidate'
            END AS verdict""",
        )
    )
