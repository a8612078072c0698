"""Fetched product pages to a reference image address per page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OG_IMAGE = r'<meta property="og:image" content="([^"]+)"'


def _tag_images(html: Column) -> Column:
    """Each image tag's own ``src`` value, in page order; empty for a tag without one."""
    return F.transform(F.regexp_extract_all(html, F.lit("<img[^>]*"), F.lit(0)),
                       lambda tag: F.regexp_extract(tag, r'(?<![\w-])src="([^"]*)"', 1))


def product_images(pages: DataFrame) -> DataFrame:
    """``(page_id, product, image_url)``: NULL unless the fetch returned HTTP 200.

    The address is the page's Open Graph image, or else that of the first
    image served over https whose address names a product or a CDN.
    """
    shared = F.nullif(F.regexp_extract("html", OG_IMAGE, 1), F.lit(""))
    shown = F.get(F.filter(_tag_images(F.col("html")), lambda src: src.rlike("^https://(?s:.+)(product|cdn)")), F.lit(0))
    url = F.when(F.col("status_code") == 200, F.coalesce(shared, shown))
    return pages.select("page_id", "product", url.alias("image_url"))


def latest_image_per_product(pages: DataFrame) -> DataFrame:
    """The image of each product's most recent page (greatest fetch time, then page id)."""
    images = product_images(pages.select("page_id", "product", "status_code", "html", "fetched_at")
                            ).join(pages.select("page_id", "fetched_at"), "page_id")
    return (images.groupBy("product")
            .agg(F.max_by("image_url", F.struct("fetched_at", "page_id")).alias("image_url")))
