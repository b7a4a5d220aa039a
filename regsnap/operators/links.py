"""Link discovery over captured portal pages.

From rendered page captures to an ordered manifest of archive links:
extract anchors, resolve them against the page URL, keep release archives,
tag each with its federation (a state code or range), deduplicate, filter
by federation and take the first ``max_files``.  Link order is
``(page_id, pos)`` of a link's first occurrence.  Every step is a native
DataFrame expression; only ``dedupe_links`` shuffles, on the URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.contract import DENUE, SchemaContract
from regsnap.functions import html, urls


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor with a non-empty href: page_id, pos, href, text."""
    found = F.transform(
        html.anchors(F.col("html")),
        lambda a: F.struct(html.href_of(a["attrs"]).alias("href"), a["inner"].alias("inner")))
    kept = F.filter(found, lambda a: a["href"].isNotNull() & (a["href"] != ""))
    return (pages.where(F.col("html").isNotNull())
            .select("page_id", F.posexplode(kept).alias("pos", "a"))
            .select("page_id", F.col("pos").cast("int").alias("pos"),
                    html.decode_attribute(F.col("a.href")).alias("href"), html.anchor_text(F.col("a.inner")).alias("text")))


def resolve_urls(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Adds abs_href: href, trimmed, resolved against its page's url."""
    trimmed = F.regexp_replace("href", r"^[\t\n\f\r ]+|[\t\n\f\r ]+$", "")
    page_urls = pages.select("page_id", "url")
    return (links.join(page_urls, "page_id")
            .withColumn("abs_href", urls.resolve_url(trimmed, F.col("url")))
            .drop("url"))


def is_archive_link(abs_href: Column, contract: SchemaContract = DENUE, mode: str = "strict") -> Column:
    return urls.url_path(abs_href).rlike(contract.archive_path_pattern(mode))


def filter_archive_links(resolved: DataFrame, contract: SchemaContract = DENUE,
                         mode: str = "strict") -> DataFrame:
    """Keep links whose URL path names a zipped CSV release."""
    return resolved.where(is_archive_link(F.col("abs_href"), contract, mode))


def federation_of(abs_href: Column, text: Column, contract: SchemaContract = DENUE) -> Column:
    """Code from the URL, else the trimmed anchor text, else ``unknown``."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    fallback = F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit("unknown")).otherwise(trimmed)
    return F.coalesce(urls.federation_code(abs_href, contract.federation_pattern), fallback)


def tag_federation(resolved: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    return resolved.withColumn("federation", federation_of(F.col("abs_href"), F.col("text"), contract))


def dedupe_links(tagged: DataFrame) -> DataFrame:
    """One row per abs_href: first (page_id, pos), last text and federation."""
    order = F.struct("page_id", "pos")
    return (tagged.groupBy("abs_href")
            .agg(F.min(order).alias("first"),
                 F.max_by(F.struct("text", "federation"), order).alias("last"))
            .select("abs_href", "first.page_id", "first.pos", "last.text", "last.federation"))


def parse_federation_filter(value: str | None) -> list[str]:
    """``" 15,09 , ,31-33"`` -> ``["15", "09", "31-33"]``; blanks dropped."""
    if value is None:
        return []
    return [item.strip() for item in value.split(",") if item.strip()]


def filter_federations(links: DataFrame, federation_filter: str | list[str] | None) -> DataFrame:
    """Keep links whose federation equals an item of the filter; none keeps all."""
    items = (parse_federation_filter(federation_filter) if isinstance(federation_filter, str) or
             federation_filter is None else [x for x in federation_filter if x])
    return links.where(F.col("federation").isin(items)) if items else links


def with_link_order(links: DataFrame, max_files: int | None = None) -> DataFrame:
    """Adds link_order, the 0-based rank by (page_id, pos); keeps the first
    ``max_files`` rows.  The limit plans as a top-n; the unlimited rank is
    computed by sorting and numbering partitions, never in one task."""
    if max_files is not None and max_files < 0:
        raise ValueError(f"max_files must not be negative: {max_files}")
    keys = [F.col("page_id"), F.col("pos"), F.col("abs_href")]
    if max_files is not None:
        top = links.orderBy(*keys).limit(max_files)
        w = Window.orderBy(*keys)
        return top.withColumn("link_order", (F.row_number().over(w) - 1).cast("int"))
    return rank_rows(links, keys, "link_order")


def rank_rows(df: DataFrame, keys: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Consecutive 0-based rank by ``keys`` (which must identify rows), computed
    without gathering rows in one task: rows are range-partitioned by the keys,
    numbered within their partition, and offset by the row counts of the
    partitions before theirs (a table of one row per partition)."""
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    # range partitioning samples its input first; the cache spares a second evaluation
    spread = df.cache().repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id())
    local = spread.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*keys)) - 1).cache()
    sizes = local.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))


def limit_links(links: DataFrame, max_files: int | None) -> DataFrame:
    ranked = with_link_order(links, max_files)
    return ranked.select("abs_href", "link_order", "text", "federation")


def discover_links(pages: DataFrame, contract: SchemaContract = DENUE, mode: str = "strict",
                   federation_filter: str | list[str] | None = None,
                   max_files: int | None = None, found: DataFrame | None = None) -> DataFrame:
    """The manifest of links to fetch: abs_href, link_order, text, federation, fetch_key.
    ``found`` may carry the archive links of ``pages`` already computed."""
    deduped = dedupe_links(found if found is not None else archive_links(pages, contract, mode))
    selected = with_link_order(filter_federations(deduped, federation_filter), max_files)
    return selected.select("abs_href", "link_order", "text", "federation",
                           urls.fetch_key(F.col("abs_href")).alias("fetch_key"))


def archive_links(pages: DataFrame, contract: SchemaContract = DENUE, mode: str = "strict") -> DataFrame:
    """Resolved, filtered and tagged archive links of every capture."""
    resolved = resolve_urls(extract_links(pages), pages)
    return tag_federation(filter_archive_links(resolved, contract, mode), contract)


def deduped_archive_links(pages: DataFrame, contract: SchemaContract = DENUE,
                          mode: str = "strict") -> DataFrame:
    return dedupe_links(archive_links(pages, contract, mode))


def reconcile_link_count(pages: DataFrame, contract: SchemaContract = DENUE,
                         found: DataFrame | None = None) -> DataFrame:
    """Per capture: archive link count, the page's count badge, and whether they agree."""
    found = found if found is not None else archive_links(pages, contract)
    counts = (found.groupBy("page_id")
              .agg(F.count_distinct("abs_href").alias("link_count")))
    text = html.element_text_by_id(F.col("html"), contract.count_badge_id)
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    badge = F.when(trimmed.rlike(r"^[+-]?[0-9]{1,18}\z"), trimmed.cast("long"))
    expected = F.when(F.col("badge").isNotNull(),
                      F.greatest(F.col("badge") - contract.badge_offset, F.lit(0)))
    out = (pages.select("page_id", badge.alias("badge"))
           .select("page_id", "badge")
           .join(counts, "page_id", "left")
           .select("page_id", F.coalesce("link_count", F.lit(0)).cast("long").alias("link_count"),
                   "badge", expected.alias("expected")))
    matches = F.col("badge").isNull() | (F.col("expected") == F.col("link_count"))
    return out.withColumn("matches", matches)


def publication_coverage(pages: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    """Per (federation, folder year): distinct releases and first/last capture showing one."""
    links = archive_links(pages, contract).join(pages.select("page_id", "captured_at"), "page_id")
    year = F.regexp_extract(urls.url_path(F.col("abs_href")), contract.folder_year_pattern, 1)
    return (links.withColumn("folder_year", year)
            .groupBy("federation", "folder_year")
            .agg(F.count_distinct("abs_href").alias("releases"),
                 F.min("captured_at").alias("first_seen"),
                 F.max("captured_at").alias("last_seen")))


def successful_captures(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def new_release_links(pages: DataFrame, contract: SchemaContract = DENUE) -> DataFrame:
    """Archive links of each successful capture missing from the previous
    successful capture of the same url (all links of a url's first capture)."""
    ok = successful_captures(pages)
    w = Window.partitionBy("url").orderBy("captured_at", "page_id")
    chain = ok.select("page_id", "url", "captured_at",
                      F.lag("page_id").over(w).alias("previous_page_id"))
    links = archive_links(ok, contract).select("page_id", "abs_href").distinct()
    current = links.join(chain, "page_id")
    previous = links.withColumnRenamed("page_id", "previous_page_id")
    return (current.join(previous, ["previous_page_id", "abs_href"], "left_anti")
            .select("page_id", "url", "captured_at", "abs_href"))
