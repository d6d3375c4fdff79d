"""Main content extraction from HTML using per-host wrapper induction.

Pages on the same host share a template. Aligning their token streams produces a wrapper: a
union-free regular expression that locates the template's static text, links and free-form content.
All pages are used. Spark aggregates pages by layout, then aligns each host's distinct layouts in a
tree merge so that no single task processes all of a large host. Layouts too diverse for one wrapper
go into secondary wrappers, which pool statistics for the slots they share with the main wrapper.
"""

import json
from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from comeback.llm import arrays, wrappers
from comeback.llm.articles import Slot, extract_article_text
from comeback.llm.frames import join_with_auto_broadcast, sanitize_text
from comeback.llm.markup import parse_page
from comeback.workspace import checkpoint

# A layout that would grow a wrapper beyond this many slots goes into a secondary wrapper.
MAX_SLOTS = 1_000
LAYOUTS_PER_MERGE = 200

_LAYOUT_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "pattern": pa.string(),
        "slots": pa.list_(pa.list_(pa.int64())),
    }
)
_LAYOUT_FIELDS = "host string, pattern string, slots array<array<long>>"
_MERGED_SCHEMA = pa.schema(
    [*_LAYOUT_SCHEMA, ("layouts", pa.list_(pa.int64())), ("full", "bool")]
)
_MERGED_FIELDS = f"{_LAYOUT_FIELDS}, layouts array<long>, full boolean"


def _url_host() -> Column:
    """Extract the lowercase host from `url`, or null if it has none."""
    host_pattern = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    host = regexp_extract(col("url").cast("string"), host_pattern, 1)
    return nullif(lower(host), lit("")).alias("host")


def _parse_page_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "html"):
        layouts = [
            wrappers.encode(parse_page(html)) for html in batch["html"].to_pylist()
        ]
        patterns = [pattern for pattern, _ in layouts]
        slots = [[Slot.of(blocks) for blocks in texts] for _, texts in layouts]
        yield pa.record_batch([batch["host"], patterns, slots], _LAYOUT_SCHEMA)


def _aggregate_slot() -> Column:
    agg_funcs = [F.sum] * 3 + [F.min] * 3 + [F.max] * 3
    return array(*(agg(col("slot")[i]) for i, agg in enumerate(agg_funcs))).alias(
        "slot"
    )


def _collect_ordered_slots() -> Column:
    return sort_array(collect_list(struct("place", "slot")))["slot"]


def _aggregate_layouts(pages: DataFrame) -> DataFrame:
    """Aggregate slot statistics across pages, returning one row per host and layout."""
    # Attach the pattern to the first slot only, rather than duplicating it for every slot.
    entries = transform(
        "slots",
        lambda stats, index: struct(
            index.alias("place"),
            stats.alias("slot"),
            when(index == 0, col("pattern")).alias("pattern"),
        ),
    )
    return (
        pages.select(_url_host(), sanitize_text("html"))
        .dropna(subset="host")
        .mapInArrow(_parse_page_layouts, _LAYOUT_FIELDS)
        .withColumn("layout", xxhash64("pattern"))
        .select("host", "layout", inline(entries))
        .groupBy("layout", "host", "place")
        .agg(F.max("pattern").alias("pattern"), _aggregate_slot())
        .groupBy("layout", "host")
        .agg(F.max("pattern").alias("pattern"), _collect_ordered_slots().alias("slots"))
        .select("host", "pattern", "slots", array("layout").alias("layouts"))
    )


def _decode_wrapper(pattern: str, slots: list[list[int]]) -> list[wrappers.Term]:
    return wrappers.decode(pattern, map(Slot._make, slots))


def _try_merge_wrappers(existing: dict, incoming: dict) -> dict | None:
    """Merge two wrappers, or return None if the result is larger than both and `MAX_SLOTS`."""
    matched_slots = []

    def merge_slots(left: Slot, right: Slot) -> Slot:
        matched_slots.append(right)
        return left.merged(right)

    terms = wrappers.align(existing["terms"], incoming["terms"], merge_slots)
    size = existing["size"] + incoming["size"] - len(matched_slots)
    if size > max(MAX_SLOTS, existing["size"], incoming["size"]):
        return None
    return {
        "terms": terms,
        "size": size,
        "layouts": existing["layouts"] + incoming["layouts"],
    }


def _build_wrappers(rows: Iterator[dict]) -> list[dict]:
    """Merge each row into the first wrapper with enough capacity, or start a new wrapper."""
    host_wrappers = []
    for row in rows:
        terms = _decode_wrapper(row["pattern"], row["slots"])
        incoming = {
            "terms": terms,
            "size": len(row["slots"]),
            "layouts": row["layouts"],
        }
        for index, existing in enumerate(host_wrappers):
            if merged := _try_merge_wrappers(existing, incoming):
                host_wrappers[index] = merged
                break
        else:
            host_wrappers.append(incoming)
    return host_wrappers


def _merge_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in arrays.split_batches_by_bytes(batches, "pattern")
        for row in batch.to_pylist()
    )
    merged = []
    for (host, _), layouts in groupby(rows, itemgetter("host", "part")):
        for index, wrapper in enumerate(_build_wrappers(layouts)):
            pattern, slots = wrappers.encode(wrapper["terms"])
            # At most two wrappers per merge advance to the next round, which keeps merges small.
            is_full = index > 0 and 2 * len(slots) > MAX_SLOTS
            row = {"host": host, "pattern": pattern, "slots": slots}
            merged.append(row | {"layouts": wrapper["layouts"], "full": is_full})
        if len(merged) >= LAYOUTS_PER_MERGE:
            yield pa.RecordBatch.from_pylist(merged, _MERGED_SCHEMA)
            merged = []
    yield pa.RecordBatch.from_pylist(merged, _MERGED_SCHEMA)


def _map_slots_to_main(patterns: pa.Array, main_patterns: pa.Array) -> pa.Array:
    """Map each pattern's slots to their indices in the main pattern, using -1 if unmatched."""
    mappings = []
    for pattern, main_pattern in zip(patterns, main_patterns, strict=True):
        slot_counter, matches = count(), {}
        terms = wrappers.decode(pattern.as_py(), slot_counter)
        main_terms = wrappers.decode(main_pattern.as_py(), count())
        wrappers.align(terms, main_terms, matches.setdefault, widen=False)
        mappings.append([matches.get(index, -1) for index in range(next(slot_counter))])
    return pa.array(mappings, pa.list_(pa.int32()))


def _pool_slot_stats(host_wrappers: DataFrame) -> DataFrame:
    """Pick each host's most common wrapper as main and pool statistics of slots aligned to it."""
    rank = struct(array_max("slots"), col("layouts")[0].alias("layout"), "pattern")
    main_wrappers = checkpoint(
        host_wrappers.groupBy("host").agg(F.max(rank).alias("main"))
    )
    main_indices = arrow_udf(_map_slots_to_main, "array<int>")(
        "pattern", "main.pattern"
    ).alias("places")
    layouts = when(col("layouts")[0] != col("main.layout"), col("layouts")).alias(
        "layouts"
    )
    aligned = checkpoint(
        join_with_auto_broadcast(host_wrappers, main_wrappers, ["host"]).select(
            *host_wrappers.columns[:3], layouts, main_indices
        )
    )
    totals = checkpoint(
        aligned.select(
            "host", inline(arrays_zip("places", "slots")).alias("place", "slot")
        )
        .where("place >= 0")
        .groupBy("host", "place")
        .agg(_aggregate_slot())
        .groupBy("host")
        .agg(_collect_ordered_slots().alias("totals"))
    )
    slots = zip_with(
        "places", "slots", lambda index, slot: coalesce(get("totals", index), slot)
    )
    return (
        join_with_auto_broadcast(aligned, totals, ["host"])
        .withColumn("slots", slots)
        .select(host_wrappers.columns)
    )


def infer_wrappers(
    pages: DataFrame, layouts_per_merge: int = LAYOUTS_PER_MERGE
) -> DataFrame:
    """Infer wrappers, returning one row of `host`, `pattern`, `slots` and `layouts` for each.

    `pattern` and `slots` are the inputs to `wrappers.decode`. Each host has one main wrapper, whose
    `layouts` is null. For a secondary wrapper, `layouts` lists the hashes of the layouts it covers.
    """
    layouts = checkpoint(_aggregate_layouts(pages))
    finalized_dfs = []
    num_groups = layouts.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    while num_groups > 1:
        num_groups = -(-num_groups // layouts_per_merge)
        merged = checkpoint(
            layouts.withColumn(
                "part", pmod(xxhash64("pattern", "slots"), lit(num_groups))
            )
            .repartition("host", "part")
            # Sort the most common layout first so that the others are aligned against it.
            .sortWithinPartitions("host", "part", desc("slots"), "pattern")
            .mapInArrow(_merge_layouts, _MERGED_FIELDS)
        )
        finalized_dfs.append(merged.where(col("full")).drop("full"))
        layouts = merged.where(~col("full")).drop("full")
    for finalized_df in finalized_dfs:
        layouts = layouts.unionByName(finalized_df)
    if layouts.groupBy("host").count().where("count > 1").isEmpty():
        return layouts.withColumn("layouts", lit(None).cast("array<long>"))
    return checkpoint(_pool_slot_stats(layouts))


def _encode_patterns(htmls: pa.Array) -> pa.Array:
    return pa.array(
        [wrappers.encode(parse_page(html.as_py()))[0] for html in htmls], pa.string()
    )


def _join_wrappers(pages: DataFrame, host_wrappers: DataFrame) -> DataFrame:
    """Join each page to the secondary `wrapper` for its layout, or else its host's main wrapper."""
    keyed_wrappers = host_wrappers.withColumn("wrapper", col("layouts")[0])
    lookup = keyed_wrappers.select(
        "host", "wrapper", "pattern", to_json("slots").alias("slots")
    )
    layout_to_wrapper = keyed_wrappers.select(
        "host", "wrapper", explode("layouts").alias("layout")
    )
    if layout_to_wrapper.isEmpty():
        return join_with_auto_broadcast(pages, lookup, ["host"], "left")
    # Reparse a page to get its layout only if its host has secondary wrappers.
    multi_wrapper_hosts = layout_to_wrapper.select(
        "host", lit(True).alias("varied")
    ).distinct()
    pattern = arrow_udf(_encode_patterns, "string")(
        when(col("varied"), col("html")).otherwise("")
    )
    pages = join_with_auto_broadcast(
        pages, multi_wrapper_hosts, ["host"], "left"
    ).withColumn("layout", xxhash64(pattern))
    pages = join_with_auto_broadcast(
        pages, layout_to_wrapper, ["host", "layout"], "left"
    )
    return join_with_auto_broadcast(pages, lookup, ["host", "wrapper"], "left")


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "html"):
        wrapper_cache, texts = {}, []
        for row, key in enumerate(
            zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist())
        ):
            if key not in wrapper_cache:
                pattern, slots = (
                    batch[name][row].as_py() or "[]" for name in ("pattern", "slots")
                )
                wrapper_cache[key] = _decode_wrapper(pattern, json.loads(slots))
            texts.append(
                extract_article_text(
                    parse_page(batch["html"][row].as_py()), wrapper_cache[key]
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_articles(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` from the full HTML of each row of `pages`.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with newlines; a line break tag ends a block. `host_wrappers` is inferred from `pages`
    by default. For a page with no host or wrapper, extraction uses only the page's own markup.

    Null or empty HTML, or a page without an article, yields an empty string. Duplicate rows get
    identical results, other columns are ignored, and empty input yields an empty result.
    """
    if host_wrappers is None:
        host_wrappers = infer_wrappers(pages)
    key_cols = (col("page_id").cast("long"), col("url").cast("string"))
    pages_with_wrappers = _join_wrappers(
        pages.select(*key_cols, _url_host(), sanitize_text("html")), host_wrappers
    )
    return pages_with_wrappers.mapInArrow(
        _extract_article_batches, "page_id long, url string, text string"
    )
