"""Extract the article from each web page by inferring its site's templates.

Each host's distinct pages are sorted by layout (`html_layouts`) and partitioned into cohorts. This
spreads large hosts across tasks while co-locating pages that share a layout, even a rare one.
Templates are inferred from all pages in a cohort (`html_template`), and articles are extracted from
the remaining slots (`html_articles`). Pages are shuffled once, or twice if the cohort assignment
table is too large to broadcast.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract,
    struct,
    trim,
    when,
    xxhash64,
)

from ordermill.functions.columns import to_column
from ordermill.llm.floods import explode_copies, split_hot_rows
from ordermill.llm.frames import broadcast_if_small, key_field, sanitize_text
from ordermill.llm.html_articles import extract_site_articles
from ordermill.llm.html_layouts import fingerprint_layout
from ordermill.llm.html_tokens import tokenize
from ordermill.operators.joins import enrich
from ordermill.operators.ordered import OrderedRows
from ordermill.operators.skew import salt_hot_keys
from ordermill.scratch import materialize, release

HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
COHORT_BYTES = 4 << 20
PAGE_OVERHEAD_BYTES = 32 << 10
# A cohort that contains a layout gets at least this many of its pages, or all that the host has.
LAYOUT_PAGES = 8
# Minimum distinct pages per range when splitting a host, regardless of page size. Co-locating
# layouts then moves fewer than `LAYOUT_PAGES` pages across either range boundary.
RUN_PAGES = 24


def extract_articles(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    cohort_bytes: int = COHORT_BYTES,
) -> DataFrame:
    """Return each page's `key`, `url` and article `text`, with blocks separated by a blank line.

    Character references are decoded and whitespace within a block is collapsed to one space.
    Template text is removed, along with any side container that starts with it. So are non-article
    slots and anything that markup or a caption identifies as boilerplate (menus, ads, forms,
    comments, etc.). A page that has no host, or is its host's only page, has no template and relies
    on those hints alone.

    Null or empty pages produce empty text, and long pages are not truncated. Each input row yields
    one output row, including duplicates and rows with null keys; other columns are ignored. A row
    whose duplicates would exceed the cohort size is extracted only once.
    """
    rows = pages.select(
        to_column(key).alias("key"),
        to_column(url).cast("string").alias("url"),
        sanitize_text(html).alias("html"),
    )
    hot_split = split_hot_rows(rows, _page_bytes(), cohort_bytes)
    if hot_split is None:
        return _extract_in_cohorts(rows, cohort_bytes).toDF(key, url, "text")

    deduped = hot_split.merged.union(hot_split.others.withColumn("copies", lit(1)))
    with_counts = deduped.select(struct("key", "copies").alias("key"), "url", "html")
    articles = materialize(
        _extract_in_cohorts(with_counts, cohort_bytes).select("key.*", "url", "text")
    )
    duplicates = explode_copies(articles.filter("copies > 1")).drop("copy")
    return (
        articles.filter("copies = 1")
        .drop("copies")
        .union(duplicates)
        .toDF(key, url, "text")
    )


def _page_bytes() -> Column:
    return octet_length("html") + PAGE_OVERHEAD_BYTES


def _extract_in_cohorts(rows: DataFrame, cohort_bytes: int) -> DataFrame:
    """Extract articles from (`key`, `url`, `html`) rows, returning (`key`, `url`, `text`)."""
    hostname = regexp_extract(lower(trim("url")), HOST, 1)
    rows = rows.withColumn(
        "host", when(hostname != "", xxhash64(hostname)).otherwise(0)
    )
    rows = rows.withColumns(
        {"page": xxhash64("host", "html"), "row": xxhash64("key", "url")}
    )
    pages = materialize(_distinct_pages(rows))
    cohorts = broadcast_if_small(
        materialize(_assign_cohorts(pages, cohort_bytes).filter("cohort > 0"))
    )
    hot_pages = materialize(
        pages.filter(f"copies > 1 AND copies * bytes > {cohort_bytes}").select(
            "host", "page", "row"
        )
    )
    release(pages)

    def add_cohort(df: DataFrame) -> DataFrame:
        return df.join(cohorts, "page", "left").fillna(0, ["cohort"])

    if hot_pages.isEmpty():
        return _extract_by_cohort(add_cohort(rows)).drop("page")

    # Use one representative row when a page's duplicates (other keys or URLs) would fill a cohort.
    representatives = broadcast_if_small(hot_pages.selectExpr("page", "row AS chosen"))
    flagged = rows.join(representatives, "page", "left")
    deduped = add_cohort(flagged.filter("chosen IS NULL OR row = chosen"))
    hot_cohort_rows = deduped.join(
        broadcast_if_small(add_cohort(hot_pages)), ["host", "cohort"], "semi"
    )
    texts = (
        _extract_by_cohort(hot_cohort_rows)
        .join(representatives, "page", "semi")
        .select("page", "text")
        .distinct()
    )
    duplicates = salt_hot_keys(
        flagged.filter("row != chosen").select("key", "url", "page"), "page"
    )
    duplicates = enrich(duplicates, materialize(texts), "page", "inner")
    return _extract_by_cohort(deduped).unionByName(duplicates).drop("page")


def _distinct_pages(rows: DataFrame) -> DataFrame:
    """Return `layout`, `bytes`, `copies` and a representative `row` per (`host`, `page`)."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts = [
                fingerprint_layout(tokenize(page.as_py())) for page in batch["html"]
            ]
            yield batch.drop_columns("html").append_column(
                "layout", pa.array(layouts, pa.binary())
            )

    with_size = rows.select(
        "host", "page", "row", _page_bytes().cast("long").alias("bytes"), "html"
    )
    schema = "host long, page long, row long, bytes long, layout binary"
    grouped = with_size.mapInArrow(fingerprint_batches, schema).groupBy("host", "page")
    min_exprs = (F.min(name).alias(name) for name in ("layout", "bytes", "row"))
    return grouped.agg(*min_exprs, count("*").alias("copies"))


def _assign_cohorts(pages: DataFrame, cohort_bytes: int) -> DataFrame:
    """Assign each `page` a `cohort` by splitting each host into equal ranges sorted by layout."""
    weight = least("bytes", lit(max(cohort_bytes // RUN_PAGES, 1))).alias("weight")
    pages = pages.select("host", "layout", "page", weight)
    layout_sizes = pages.groupBy("host", "layout").agg(F.sum("weight").alias("size"))
    ranges = (
        OrderedRows.of(layout_sizes, ["layout"], ["host"])
        .running_sums(stop="size")
        .rows()
    )
    layout_key = xxhash64("host", "layout").alias("kind")
    ranked = OrderedRows.of(pages.select(layout_key, "page"), ["page"], ["kind"])
    ranked = salt_hot_keys(ranked.running_sums(place=lit(1)).rows(), "kind")
    joined = enrich(
        ranked, ranges.select(layout_key, "size", "stop", "stop_total"), "kind", "inner"
    )

    # Clamp the rank so that a cohort boundary never splits a layout's first or last pages.
    clamped_rank = f"""if(place_total < {2 * LAYOUT_PAGES}, (place_total + 1) / 2,
        least(greatest(place, {LAYOUT_PAGES}), place_total - {LAYOUT_PAGES - 1}))"""
    fraction = (
        f"(stop - size + size * ({clamped_rank} - 0.5D) / place_total) / stop_total"
    )
    num_cohorts = f"greatest(stop_total DIV {max(cohort_bytes, RUN_PAGES)}, 1)"
    return joined.selectExpr("page", f"floor({fraction} * {num_cohorts}) AS cohort")


def _extract_by_cohort(cohort_rows: DataFrame) -> DataFrame:
    def extract(group: pa.Table) -> pa.Table:
        pages = group["html"].to_pylist()
        sites = [pages] if group["host"][0].as_py() else [[page] for page in pages]
        texts = [text for site in sites for text in extract_site_articles(site)]
        id_columns = group.select(["key", "url", "page"])
        return id_columns.append_column("text", pa.array(texts, pa.string()))

    cohort_rows = cohort_rows.select("key", "url", "page", "html", "host", "cohort")
    schema = f"{key_field(cohort_rows)}, url string, page long, text string"
    return cohort_rows.groupBy("host", "cohort").applyInArrow(extract, schema)
