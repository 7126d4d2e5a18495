"""Extract the main text of web pages using per-host wrapper induction.

1. Reduce each page to a much smaller outline, and deduplicate the outlines.
2. Hash each host's outlines into cohorts, so a large host yields many small groups and avoids skew.
3. Align each cohort to propose a wrapper, then select the host's template with the most supporting
   pages. Voting filters out content that the pages of a single cohort share by chance.
4. Apply each host's wrapper to its pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from claimcast.functions.columns import named
from claimcast.llm.batches import (
    TextSlices,
    limit_arrow_batch_size,
    map_texts,
    iter_text_slices,
)
from claimcast.llm.documents import unpack_rows
from claimcast.llm.urls import extract_host
from claimcast.llm.wrappers import (
    extract_article,
    load_wrapper,
    outline_of,
    propose_wrapper,
)
from claimcast.operators.lookups import join_lookup
from claimcast.sources.workspace import materialize, release

COHORT_PAGES = 24

_PROPOSAL_TYPE = pa.struct(
    [("wrapper", pa.string()), ("template", pa.string()), ("pages", pa.int64())]
)


def induce_wrappers(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    cohort_pages: int = COHORT_PAGES,
) -> DataFrame:
    """Materialize a ``host`` and ``wrapper`` row for each host with at least two distinct pages.

    Pages are aligned in cohorts of about ``cohort_pages``, assigned by content hash, so the result
    does not depend on input partitioning. Ties in page count go to the shorter template. The table
    can be reused for later crawls.
    """

    def build_outlines(slices: TextSlices) -> Iterator[pa.Array]:
        return (
            pa.array(list(map(outline_of, html_slice)), pa.string())
            for html_slice in slices
        )

    def propose_wrappers(cohorts: pa.Array) -> pa.Array:
        return pa.array(
            [propose_wrapper(cohort.as_py()) for cohort in cohorts], _PROPOSAL_TYPE
        )

    limit_arrow_batch_size(pages.sparkSession)
    host = extract_host(named(url_column))
    outline = map_texts(named(html_column), build_outlines, "string").alias("outline")
    host_outlines = pages.where(host != "").select(host.alias("host"), outline)
    outlines = materialize(host_outlines.distinct())
    host_counts = materialize(outlines.groupBy("host").count().where("count > 1"))

    cohort_id = pmod(xxhash64("outline"), ceil(col("count") / cohort_pages))
    grouped = join_lookup(
        outlines, host_counts, ["host"], "inner", row_id="outline"
    ).groupBy("host", cohort_id)
    cohorts = grouped.agg(collect_list("outline").alias("outlines"))
    proposal = arrow_udf(
        propose_wrappers, from_arrow_type(_PROPOSAL_TYPE)
    ).asNondeterministic()("outlines")
    proposals = cohorts.select("host", proposal.alias("proposal")).select(
        "host", "proposal.*"
    )
    wrappers = materialize(_select_best_wrappers(proposals.dropna()))
    release(outlines, host_counts)
    return wrappers


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    text_column: str = "text",
    wrappers: DataFrame | None = None,
) -> DataFrame:
    """Return ``pages`` with the article text in ``text_column``, adding or replacing that column.

    The full HTML is parsed. Menus, headers, footers, sidebars, notices, ads, forms, scripts,
    styles and reader comments are removed, and the remaining blocks are joined with newlines.
    ``wrappers`` defaults to the result of :func:`induce_wrappers` and is joined to the pages with a
    size-checked broadcast or a salted join.

    Null or empty HTML yields empty text. A page with a null URL, or the only page of its host, is
    extracted using its own structure. Duplicate rows get the same text and never cause an article
    to be treated as template content. Empty input returns an empty result.
    """

    def extract_articles(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        load_cached_wrapper = lru_cache(load_wrapper)
        for html_batch, serialized_wrappers in batches:
            wrapper_trees = (
                load_cached_wrapper(wrapper.as_py()) for wrapper in serialized_wrappers
            )
            for html_slice in iter_text_slices(html_batch):
                yield pa.array(
                    list(map(extract_article, html_slice, wrapper_trees)), pa.string()
                )

    limit_arrow_batch_size(pages.sparkSession)
    if wrappers is None:
        wrappers = induce_wrappers(pages, url_column, html_column)
    url = named(url_column)
    page_hash = xxhash64(url, named(html_column)).alias("page")
    packed = pages.select(
        extract_host(url).alias("host"), page_hash, struct("*").alias("row")
    )
    text = arrow_udf(extract_articles, "string")(col("row")[html_column], "wrapper")
    return unpack_rows(
        join_lookup(packed, wrappers, ["host"], row_id="page"), {text_column: text}
    )


def _select_best_wrappers(proposals: DataFrame) -> DataFrame:
    """Pick each host's best-supported template and return its largest cohort's ``wrapper``."""
    largest_cohort_wrapper = F.max(struct("pages", "wrapper"))["wrapper"].alias(
        "wrapper"
    )
    templates = proposals.groupBy("host", "template").agg(
        F.sum("pages").alias("votes"), largest_cohort_wrapper
    )
    best_template = F.max(struct("votes", -length("template"), "wrapper"))
    return templates.groupBy("host").agg(best_template["wrapper"].alias("wrapper"))
