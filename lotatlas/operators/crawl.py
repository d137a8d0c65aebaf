"""Link graph of the site crawl: outgoing links of list pages, the crawl frontier and page depths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.graphs import (
    select_nearest_label,
    shortest_paths,
    propagate_labels,
)
from lotatlas.algorithms.keyed import join_lookup_table
from lotatlas.functions.columns import evaluate_once
from lotatlas.functions.text import trimmed
from lotatlas.functions.urls import is_on_domain, resolve_url, strip_fragment
from lotatlas.workspace import stage


def page_links(hrefs: DataFrame) -> DataFrame:
    """Explode `extract_list_page_hrefs` to one row per link: page_id, link_kind, position, url and absolute `target`."""
    hrefs_by_kind = hrefs.distinct().selectExpr(
        "page_id",
        "url",
        "stack(2, 'product', product_hrefs, 'next', next_hrefs) AS (link_kind, hrefs)",
    )
    links = hrefs_by_kind.select(
        "page_id", "link_kind", "url", F.posexplode("hrefs").alias("index", "href")
    )
    target = evaluate_once(resolve_url("url", trimmed("href")))
    return links.select(
        "page_id",
        "link_kind",
        (F.col("index") + 1).alias("position"),
        "url",
        target.alias("target"),
    )


def link_frontier(links: DataFrame, pages: DataFrame, domain: str) -> DataFrame:
    """Return the link targets on `domain` that are not in `pages`. Failed fetches also count as visited."""
    targets = links.withColumn("target", strip_fragment("target")).filter(
        is_on_domain("target", domain)
    )
    candidates = targets.groupBy("target").agg(
        F.when(F.bool_or(F.col("link_kind") == "product"), "detail")
        .otherwise("index")
        .alias("kind"),
        F.count_distinct("url").alias("referrers"),
        F.min("page_id").alias("first_page_id"),
    )
    return candidates.join(
        pages.select(strip_fragment("url").alias("target")).distinct(),
        "target",
        "left_anti",
    )


def page_depths(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each fetched URL's link depth from the nearest start page, breaking ties by smallest start URL.

    Only list pages have outgoing links, so the shortest-path search is limited to them. The far more numerous
    detail pages get their depth in a single propagation step afterwards.
    """
    edges = stage(
        links.select(
            F.col("url").alias("src"), strip_fragment("target").alias("dst")
        ).distinct(),
        "links",
    )
    list_page_edges = join_lookup_table(
        edges, edges.select(F.col("src").alias("dst")).distinct(), ["dst"], "left_semi"
    )
    start_nodes = (
        pages.filter(F.col("kind") == "start")
        .select(F.col("url").alias("node"))
        .distinct()
    )
    list_page_depths = shortest_paths(list_page_edges, start_nodes)
    reachable = select_nearest_label(
        list_page_depths.unionByName(propagate_labels(list_page_depths, edges))
    )
    depths = reachable.selectExpr(
        "node AS url", "CAST(depth AS int) AS depth", "origin AS start_url"
    )
    return pages.select("url").distinct().join(depths, "url", "left")
