"""Jobs about how products hang together: through their reviewers and through the catalog's related lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.literals import decoded
from shelfscope.operators.importance import importance
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.overlap import meeting_sets
from shelfscope.operators.pairs import partners
from shelfscope.sources.sinks import stored_table
from shelfscope.sources.tables import load_table

PARTNERS = 10
# One shared reviewer may be chance.
MIN_SHARED = 2


def co_reviewed_products(ratings: DataFrame, k: int = PARTNERS, min_shared: int = MIN_SHARED) -> DataFrame:
    """Per product, the ``k`` others that share the most reviewers with it, for a list of what its reviewers also rated."""
    found = partners(ratings, "reviewerID", "asin", min_shared, k)
    return found.select(F.col("item").alias("asin"), "rank", F.col("partner").alias("partner_asin"), F.col("shared").alias("shared_reviewers"))


def product_links(products: DataFrame) -> DataFrame:
    """(node, links): the other catalog products in any of a product's related lists."""
    edges = products.select("asin", F.explode(F.array_distinct(F.flatten(F.map_values(decoded(products, "related"))))).alias("to")).where("asin <> to")
    # A popular product stands in many lists.
    known = lookup_join(edges, products.select(F.col("asin").alias("to")), "to", "inner")
    links = known.groupBy("asin").agg(F.collect_list("to").alias("links"))
    return products.select("asin").join(links, "asin", "left").select(F.col("asin").alias("node"), "links")


def product_importance(products: DataFrame) -> DataFrame:
    """Every catalog product's importance in the graph of related products; all add up to one."""
    return importance(product_links(products)).select(F.col("node").alias("asin"), "importance")


# ---------------------------------------------------------------- titles

MIN_TITLE_WORDS = 4
SIMILARITY_PERCENT = 70


def similar_titles(products: DataFrame, percent: int = SIMILARITY_PERCENT, min_words: int = MIN_TITLE_WORDS) -> DataFrame:
    """(asin, other_asin, similarity) of products whose titles share at least ``percent`` of all their different words.

    Case, order, repeats and blanks don't matter; titles with fewer than ``min_words`` different words take no part.
    Titles meet by several of the rarest words that they share, so common words alone bring few together.  Equal titles are compared once.
    """
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("title"), " ", -1), lambda w: w != "")))
    titled = products.select("asin", words.alias("words")).where(F.size("words") >= min_words)
    # Words hold no blanks, so joined they still tell titles apart.
    titled = stored_table(titled.select("asin", F.array_join("words", " ").alias("title")), "titles")
    distinct = titled.groupBy("title").agg(F.count(F.lit(1)).alias("products"))
    listed = distinct.select("title", F.explode(F.split("title", " ")).alias("word"))
    counts = listed.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = lookup_join(listed, counts, "word", "inner").groupBy("title").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("words"))
    ranked = stored_table(ranked.select(F.monotonically_increasing_id().alias("id"), "title", F.col("words.word").alias("words")), "ranked-titles")
    met = meeting_sets(ranked, percent)
    for side in "ab":
        met = met.join(ranked.select(F.col("id").alias(side), F.col("title").alias(f"{side}_title"), F.col("words").alias(f"{side}_words")), side)
    both = F.size(F.array_intersect("a_words", "b_words"))
    either = F.size("a_words") + F.size("b_words") - both
    close = met.select("a_title", "b_title", both.alias("both"), either.alias("either")).where(F.col("both") * 100 >= F.col("either") * percent)
    equal = distinct.where("products > 1").select(F.col("title").alias("a_title"), F.col("title").alias("b_title"), F.lit(1).alias("both"), F.lit(1).alias("either"))
    pairs = close.union(equal)
    for side in "ab":
        pairs = pairs.join(titled.select(F.col("title").alias(f"{side}_title"), F.col("asin").alias(side)), f"{side}_title")
    different = (F.col("a_title") != F.col("b_title")) | (F.col("a") < F.col("b"))
    return pairs.where(different).select(F.least("a", "b").alias("asin"), F.greatest("a", "b").alias("other_asin"), (F.col("both") / F.col("either")).alias("similarity"))


# ---------------------------------------------------------------- rules

MIN_BASKETS = 20
MIN_CONFIDENCE = 0.1
BOUGHT = ("also_bought", "bought_together")


def bought_together_rules(products: DataFrame, min_baskets: int = MIN_BASKETS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Which product tends to be bought with one or two others: (product_a, product_b, suggestion, baskets, confidence, lift).

    A product and all that its lists say is bought with it are one basket.  Larger sets are only built from smaller ones that are in enough baskets.
    """
    related = decoded(products, "related")
    lists = F.concat(*[F.coalesce(F.try_element_at(related, F.lit(c)), F.array().cast("array<string>")) for c in BOUGHT])
    baskets = stored_table(products.select("asin", lists.alias("ids")).where(F.size("ids") > 0).select(
        F.col("asin").alias("basket"), F.explode(F.array_distinct(F.concat(F.array("asin"), "ids"))).alias("item")).dropna(), "baskets")
    total = baskets.agg(F.count_distinct("basket")).scalar()
    items = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets)
    held = lookup_join(baskets, items, "item", "inner").groupBy("basket").agg(F.array_sort(F.collect_list(F.struct("item", "n"))).alias("items"))
    # A basket is as small as the lists of one product.
    later = F.transform("items", lambda a: F.transform(F.filter("items", lambda b: b["item"] > a["item"]), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    two = held.select("basket", F.inline(F.flatten(later))).select(
        "basket", F.col("a.item").alias("a"), F.col("a.n").alias("a_n"), F.col("b.item").alias("b"), F.col("b.n").alias("b_n"))
    two = stored_table(two, "basket-pairs")
    pairs = stored_table(two.groupBy("a", "b").agg(F.count(F.lit(1)).alias("ab"), F.first("a_n").alias("a_n"), F.first("b_n").alias("b_n")).where(F.col("ab") >= min_baskets), "pairs")
    often = two.select("basket", "a", "b").join(pairs, ["a", "b"])
    third = often.select("basket", "a", F.col("b").alias("c"), F.col("ab").alias("ac"), F.col("b_n").alias("c_n"))
    three = often.join(third, ["basket", "a"]).where("b < c").groupBy("a", "b", "c").agg(
        F.count(F.lit(1)).alias("abc"), *[F.first(c).alias(c) for c in ("ab", "ac", "a_n", "b_n", "c_n")]).where(F.col("abc") >= min_baskets)
    three = three.join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("ab").alias("bc")), ["b", "c"])

    def rule(a: str, b: str | None, to: str, together: str, given: str) -> F.Column:
        return F.struct((F.col(a)).alias("product_a"), (F.col(b) if b else F.lit(None).cast("string")).alias("product_b"), F.col(to).alias("suggestion"),
                        F.col(together).alias("baskets"), (F.col(together) / F.col(given)).alias("confidence"), F.col(f"{to}_n").alias("n"))

    single = pairs.select(F.inline(F.array(rule("a", None, "b", "ab", "a_n"), rule("b", None, "a", "ab", "b_n"))))
    double = three.select(F.inline(F.array(rule("a", "b", "c", "abc", "ab"), rule("a", "c", "b", "abc", "ac"), rule("b", "c", "a", "abc", "bc"))))
    return single.union(double).where(F.col("confidence") >= min_confidence).select(
        "product_a", "product_b", "suggestion", "baskets", "confidence", (F.col("confidence") / (F.col("n") / total)).alias("lift"))


# ---------------------------------------------------------------- jobs


def co_reviewed_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_reviewed_products(load_table(spark, data_dir, "review_ratings"))


def product_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_importance(load_table(spark, data_dir, "product_meta"))


def similar_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_titles(load_table(spark, data_dir, "product_meta"))


def bought_together_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bought_together_rules(load_table(spark, data_dir, "product_meta"))
