"""Relative links, resolved by built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.functions import as_col

# Scheme, host, path, query and fragment of a URL or link.
_PARTS = r"(?s)\A(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?\z"


def _parts(url: Column) -> list[Column]:
    scheme, *rest = (F.regexp_extract(url, _PARTS, i) for i in range(1, 6))
    return [F.lower(scheme), *rest]


def _joined(scheme: Column, host: Column, path: Column, query: Column, fragment: Column) -> Column:
    slash = F.when((host != "") & (path != "") & ~path.startswith("/"), "/").otherwise("")
    return F.concat(
        scheme, F.lit("://"), host, slash, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""),
        F.when(fragment != "", F.concat(F.lit("#"), fragment)).otherwise(""),
    )


def resolved_url(base, link) -> Column:
    """The absolute form of ``link`` on the page ``base``, an http or https URL.

    ``.`` and ``..`` are worked off from left to right; what leads above the host's root is
    ignored. An empty link is the page itself, and a link of another scheme stays as it is."""
    # Line breaks and tabs count for nothing in a link, spaces before it neither.
    base, link = (F.translate(F.regexp_replace(as_col(c), r"\A[\x00-\x20]+", ""), "\t\r\n", "") for c in (base, link))
    scheme, host, path, query, fragment = _parts(base)
    own_scheme, own_host, own_path, own_query, own_fragment = _parts(link)
    folder = F.split(path, "/")
    folder = F.when(F.element_at(folder, -1) != "", F.slice(folder, 1, F.size(folder) - 1)).otherwise(folder)
    relative = F.concat(folder, F.split(own_path, "/"))
    last = F.element_at(relative, -1)
    inner = F.filter(F.slice(relative, 2, F.greatest(F.size(relative) - 2, F.lit(0))), lambda s: s != "")
    relative = F.when(F.size(relative) > 1, F.concat(F.slice(relative, 1, 1), inner, F.array(last))).otherwise(relative)
    steps = F.when(own_path.startswith("/"), F.split(own_path, "/")).otherwise(relative)

    def step(done: Column, s: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(s == "..", up).when(s == ".", done).otherwise(F.concat(done, F.array(s)))

    done = F.aggregate(steps, F.array().cast("array<string>"), step)
    done = F.when(last.isin(".", ".."), F.concat(done, F.array(F.lit("")))).otherwise(done)
    walked = F.array_join(done, "/")
    walked = F.when(walked == "", "/").otherwise(walked)
    return (
        F.when(link == "", base)
        .when((own_scheme != "") & (own_scheme != scheme), link)
        .when(own_host != "", _joined(scheme, own_host, own_path, own_query, own_fragment))
        .when(own_path == "", _joined(scheme, host, path, F.when(own_query != "", own_query).otherwise(query), own_fragment))
        .otherwise(_joined(scheme, host, walked, own_query, own_fragment))
    )


def resolve_urls(links: DataFrame, base_col: str = "page_url", link_col: str = "href", to: str = "resolved_url") -> DataFrame:
    """``links`` with the absolute form of each link in the column ``to``; null for a null."""
    return links.withColumn(to, resolved_url(base_col, link_col))
