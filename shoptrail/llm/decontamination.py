"""Detect benchmark contamination, including copies with changed numbers, names or units, using Spark built-ins.

Items and documents are converted to templates in which numbers, names and units are typed placeholders
(slots). Sliding windows over the templates are joined on their hashes. In aligned windows, slot values must
map one-to-one, as they do in a re-parameterised question: a name changed to Eve is changed everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.identifiers import fingerprint
from shoptrail.llm.corpus import KEY, document_key, pack_documents, unpack_documents
from shoptrail.llm.working_tables import with_join_hint, materialize

# English number words, and common units of measurement and currency.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen half""".split()
UNIT_SYMBOLS = "mm cm m km ft mi mg g kg lb lbs oz ml l ms s sec min h hr mph kph usd eur gbp percent".split()
UNIT_WORDS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram
    ton tonne pound ounce milliliter millilitre liter litre gallon pint cup second minute hour day week month year
    degree watt volt dollar euro cent""".split()
IRREGULAR_UNITS = ["inch", "inches", "foot", "feet", "yen"]

# A window with fewer plain (non-slot) words than this is too generic to match as a template. It must
# match verbatim, or be extended to a longer window that has enough plain words.
MIN_PLAIN_WORDS = 4
# Shorter items are common phrases and are not evidence of contamination.
MIN_ITEM_TOKENS = 5

# A token is a number, a word, or a single character of a script that is written without spaces.
_CJK_RANGES = r"぀-ヿ一-鿿"
_TOKEN_PATTERN = (
    rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]+|[0-9]+(?:[.,][0-9]+){{0,6}}|[{_CJK_RANGES}]"
)
_CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"
# Placeholders are negative because templates encode plain words as non-negative hashes.
_NUMBER, _NAME, _UNIT = -1, -2, -3
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, tokens: int, share: double, reparameterised: boolean>>"
)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.8,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Add ``benchmark_matches``, an array of ``(item_id, tokens, share, reparameterised)`` sorted by item id.

    An item in ``benchmark`` (``item_id, text``) matches if consistent windows cover at least ``min_tokens``
    or ``min_share`` of its tokens. Windows at the same offset are consistent if at least ``min_consistency``
    of their distinct slot value pairs map one-to-one. Punctuation and whitespace are ignored, and copies
    entirely in upper, lower or title case still match. Any capitalised word is treated as a name.
    An item with fewer than ``MIN_PLAIN_WORDS`` non-slot words only matches verbatim.

    Null or empty texts and an empty benchmark produce no matches, and texts are never truncated.
    Duplicate items count once. Every input row is preserved, including duplicates, and ids may be null
    or non-unique. An existing ``benchmark_matches`` column is replaced.
    """
    index = materialize(_build_benchmark_index(benchmark, window), "benchmark")
    excerpts = materialize(_extract_excerpts(documents, index, window), "excerpts")
    aligned = _align_items(
        excerpts.drop(KEY).dropDuplicates(["excerpt"]), index, window, min_consistency
    )
    share = F.col("tokens") / F.col("item.tokens")
    match = F.struct("item.item_id", "tokens", share.alias("share"), "reparameterised")
    excerpt_matches = (
        aligned.filter((F.col("tokens") >= min_tokens) | (share >= min_share))
        .groupBy("excerpt")
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )
    matches = excerpts.join(
        with_join_hint(materialize(excerpt_matches, "verdicts")), "excerpt"
    ).select(KEY, "matches")
    annotated = pack_documents(documents).join(
        with_join_hint(materialize(matches, "matches")), KEY, "left"
    )
    return unpack_documents(
        annotated,
        {"benchmark_matches": F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA))},
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows of ``documents``, unchanged, for which ``find_benchmark_items`` finds no match."""
    annotated = find_benchmark_items(
        documents.select("doc_id", "text", F.struct("*").alias("original")), benchmark
    )
    return annotated.filter(F.size("benchmark_matches") == 0).select("original.*")


def _extract_excerpts(documents: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """Collect each document's ``windows`` that occur in the index, and fingerprint them as ``excerpt``.

    Positions are relative to the first matching window. Documents with the same ``excerpt`` have the same
    matches, so boilerplate shared by many documents and items is aligned once per item, not once per
    document-item pair.
    """
    index_widths = {
        window,
        *(width for (width,) in index.select("width").distinct().collect()),
    }
    widths = sorted(width for width in index_widths if width <= window)
    templates = _build_templates(
        documents.select(document_key().alias(KEY), F.col("text").cast("string"))
    )
    relative_windows = F.transform(
        "windows", lambda w: w.withField("position", w["position"] - F.col("first"))
    )
    return (
        _hash_windows(templates.withColumn("width", F.explode(F.lit(widths))), widths)
        .filter(F.col("width") <= max(index_widths))
        .select(KEY, "position", "hash", _slice_window("words").alias("words"))
        .join(with_join_hint(index.select("hash")), "hash", "left_semi")
        .groupBy(KEY)
        .agg(
            F.collect_set(F.struct("position", "hash", "words")).alias("windows"),
            F.min("position").alias("first"),
        )
        .select(KEY, F.sort_array(relative_windows).alias("windows"))
        .withColumn("excerpt", fingerprint("windows"))
    )


def _align_items(
    excerpts: DataFrame, index: DataFrame, window: int, min_consistency: float
) -> DataFrame:
    """Count the item ``tokens`` covered by consistent windows for each ``excerpt`` and ``item``.

    Each offset is evaluated with and without extended windows, so their extra slots cannot mask a partial copy.
    """
    extended_flags = F.when(F.col("width") > window, F.lit([True])).otherwise(
        F.lit([True, False])
    )
    slot_pairs = F.zip_with(
        "slots",
        "words",
        lambda item_word, doc_word: F.concat(item_word, F.lit(" "), doc_word),
    )
    item_values = F.transform("fillings", lambda pair: F.substring_index(pair, " ", 1))
    doc_values = F.transform("fillings", lambda pair: F.substring_index(pair, " ", -1))
    one_to_one_count = F.least(
        *(F.size(F.array_distinct(values)) for values in (item_values, doc_values))
    )
    return (
        excerpts.select("excerpt", F.inline("windows"))
        .join(with_join_hint(index), "hash")
        .select(
            "excerpt",
            "item",
            (F.col("position") - F.col("item_position")).alias("offset"),
            F.explode(extended_flags).alias("with_grown"),
            F.sequence(
                "item_position", F.col("item_position") + F.col("width") - 1
            ).alias("covered"),
            F.array_compact(slot_pairs).alias("fillings"),
        )
        .groupBy("excerpt", "item", "offset", "with_grown")
        .agg(
            _collect_union("covered").alias("covered"),
            _collect_union("fillings").alias("fillings"),
        )
        .filter(one_to_one_count >= min_consistency * F.size("fillings"))
        .groupBy("excerpt", "item")
        .agg(
            F.size(_collect_union("covered")).alias("tokens"),
            F.bool_or(item_values != doc_values).alias("reparameterised"),
        )
    )


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its upper-cased ``words`` and a ``template`` array holding one symbol per word."""
    units = [
        *UNIT_SYMBOLS,
        *UNIT_WORDS,
        *(f"{unit}s" for unit in UNIT_WORDS),
        *IRREGULAR_UNITS,
    ]

    def encode_token(token: Column, word: Column) -> Column:
        starts_lowercase = (token >= "a") & (token < "{")
        return (
            F.when(
                (token < ":") | word.isin([number.upper() for number in NUMBER_WORDS]),
                _NUMBER,
            )
            .when(word.isin([unit.upper() for unit in units]), _UNIT)
            .when(~starts_lowercase & token.rlike(_CAPITALISED_PATTERN), _NAME)
            .otherwise(F.shiftrightunsigned(F.xxhash64(word), 1))
        )

    return (
        texts.withColumn(
            "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("words", F.transform("tokens", F.upper))
        .withColumn("template", F.zip_with("tokens", "words", encode_token))
        .drop("text", "tokens")
    )


def _hash_windows(templates: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each template into sliding windows of the row's ``width``, adding ``position`` and ``hash``.

    ``width`` must be one of ``widths``. Windows of width ``widths[-1]`` with too few plain words are also
    emitted in their extended forms.
    """

    def hash_window(width: int) -> Column:
        symbols, words = (
            [F.col(name)[F.col("position") + i] for i in range(width)]
            for name in ("template", "words")
        )
        return F.when(F.col("is_crowded"), F.xxhash64(*words)).otherwise(
            F.xxhash64(*symbols)
        )

    hash_expr = F.xxhash64(_slice_window("template"))
    for width in widths:
        hash_expr = F.when(F.col("width") == width, hash_window(width)).otherwise(
            hash_expr
        )
    last_start = F.size("template") - F.col("width")
    position = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    windows = _with_plain_word_positions(templates).withColumn("position", position)
    return _with_extended_windows(windows, widths[-1]).withColumn("hash", hash_expr)


def _with_plain_word_positions(templates: DataFrame) -> DataFrame:
    """Add ``plain``, the plain word positions, and ``before``, their prefix count at each position and at the end."""
    size = F.size("template")

    def repeat_prefix_count(count: Column) -> Column:
        previous_position = F.coalesce(F.get("plain", count - 1), F.lit(-1))
        return F.array_repeat(
            count, F.coalesce(F.get("plain", count), size) - previous_position
        )

    plain_positions = F.filter(
        F.sequence(F.lit(0), size), lambda position: F.get("template", position) >= 0
    )
    prefix_counts = F.flatten(
        F.transform(F.sequence(F.lit(0), F.size("plain")), repeat_prefix_count)
    )
    return templates.withColumn("plain", plain_positions).withColumn(
        "before", prefix_counts
    )


def _with_extended_windows(windows: DataFrame, window: int) -> DataFrame:
    """Add left- and right-extended copies of each full-width window with too few plain words (``is_crowded``).

    Each copy is extended until it has ``MIN_PLAIN_WORDS`` plain words. This depends only on the template, so
    an item and its copy in a document are extended identically, however many consecutive slots they contain.
    """
    start = F.col("position")
    end = F.col("position") + F.col("width")
    prefix_counts = F.col("before")
    side = F.col("side")
    sides = F.when(
        F.col("is_crowded") & (F.col("width") == window), F.lit([-1, 0, 1])
    ).otherwise(F.lit([0]))
    extended_start = F.when(
        side < 0, F.get("plain", prefix_counts[end] - MIN_PLAIN_WORDS)
    ).otherwise(start)
    extended_end = F.when(
        side > 0, F.get("plain", prefix_counts[start] + MIN_PLAIN_WORDS - 1) + 1
    ).otherwise(end)
    return (
        windows.withColumn(
            "is_crowded", prefix_counts[end] - prefix_counts[start] < MIN_PLAIN_WORDS
        )
        .withColumn("side", F.explode(sides))
        .withColumns(
            {"position": extended_start, "width": extended_end - extended_start}
        )
        .filter(F.col("width").isNotNull())
    )


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Index the windows of each item in original, upper and title case, with their slot values in ``slots``."""
    text = F.col("text").cast("string")
    title_case = F.initcap(
        F.array_join(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), " ")
    )
    case_variants = benchmark.select(
        F.col("item_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        F.explode(F.array(text, F.upper(text), title_case)),
    ).withColumnRenamed("col", "text")
    templates = _build_templates(case_variants).withColumn(
        "width", F.least(F.size("template"), F.lit(window))
    )
    widths = list(range(min(MIN_ITEM_TOKENS, window), window + 1))
    slots = F.zip_with(
        _slice_window("template"),
        _slice_window("words"),
        lambda symbol, word: F.when(symbol < 0, word),
    )
    return (
        _hash_windows(templates.filter(F.col("width") >= widths[0]), widths)
        .select(
            "hash",
            F.struct("item_id", "text_hash", F.size("template").alias("tokens")).alias(
                "item"
            ),
            F.col("position").alias("item_position"),
            "width",
            slots.alias("slots"),
        )
        .distinct()
    )


def _slice_window(array_column: str) -> Column:
    return F.slice(array_column, F.col("position") + 1, F.col("width"))


def _collect_union(array_column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_column)))
