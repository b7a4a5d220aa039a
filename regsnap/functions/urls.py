"""URL functions as Spark column expressions (RFC 3986).

Links on portal pages are absolute, scheme-relative (``//host/...``),
root-relative, relative (``../x.zip``), query-only or fragment-only.  They
are resolved against the captured page's URL by the reference-resolution
algorithm of RFC 3986 section 5.2, dot segments included, without leaving
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3986 appendix B: scheme, authority, path, query, fragment.
URI_PATTERN = r"(?s)^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?"
_HAS_DOT_SEGMENT = r"(^|/)\.\.?(/|$)"


def _group(url: Column, idx: int) -> Column:
    return F.regexp_extract(url, URI_PATTERN, idx)


def _present(url: Column, idx: int) -> Column:
    """Whether optional group ``idx`` (the one holding its delimiter) matched."""
    return _group(url, idx) != ""


def url_path(url: Column) -> Column:
    """Path of a URL: after scheme and host, before any ``?`` or ``#``."""
    return _group(url, 5)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4; ``..`` above the root is dropped."""
    absolute = path.startswith("/")
    segments = F.split(path, "/", -1)
    segments = F.when(absolute, F.slice(segments, 2, F.size(segments))).otherwise(segments)
    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit(False).alias("dot"))

    def step(acc: Column, seg: Column) -> Column:
        out = acc["out"]
        popped = F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(0)))
        return (F.when(seg == ".", F.struct(out.alias("out"), F.lit(True).alias("dot")))
                .when(seg == "..", F.struct(popped.alias("out"), F.lit(True).alias("dot")))
                .otherwise(F.struct(F.concat(out, F.array(seg)).alias("out"),
                                    F.lit(False).alias("dot"))))

    def finish(acc: Column) -> Column:
        body = F.array_join(acc["out"], "/")
        trail = F.when(acc["dot"] & (F.size(acc["out"]) > 0), F.lit("/")).otherwise(F.lit(""))
        lead = F.when(absolute, F.lit("/")).otherwise(F.lit(""))
        joined = F.concat(lead, body, trail)
        return F.when(absolute & (joined == "//"), F.lit("/")).otherwise(joined)

    cleaned = F.aggregate(segments, start, step, finish)
    return F.when(path.rlike(_HAS_DOT_SEGMENT), cleaned).otherwise(path)


def resolve_url(ref: Column, base: Column) -> Column:
    """Target URI of reference ``ref`` against absolute ``base``."""
    r_scheme, r_auth, r_path = _present(ref, 1), _present(ref, 3), _group(ref, 5)
    r_query, r_frag = _group(ref, 6), _group(ref, 8)
    b_scheme, b_auth, b_path, b_query = _group(base, 1), _group(base, 3), _group(base, 5), _group(base, 6)
    merged_dir = F.when(_present(base, 3) & (b_path == ""), F.lit("/")).otherwise(
        F.regexp_extract(b_path, r"^(.*/)?", 1))
    path = (F.when(r_scheme | r_auth, remove_dot_segments(r_path))
            .when(r_path == "", b_path)
            .when(r_path.startswith("/"), remove_dot_segments(r_path))
            .otherwise(remove_dot_segments(F.concat(merged_dir, r_path))))
    query = F.when(~r_scheme & ~r_auth & (r_path == "") & (r_query == ""), b_query).otherwise(r_query)
    scheme = F.when(r_scheme, _group(ref, 1)).otherwise(b_scheme)
    auth = F.when(r_scheme | r_auth, _group(ref, 3)).otherwise(b_auth)
    return F.concat(scheme, auth, path, query, r_frag)


def fetch_key(url: Column) -> Column:
    """The form a fetcher logs a URL in: scheme and host lower-cased, no query or fragment."""
    return F.concat(F.lower(_group(url, 1)), F.lower(_group(url, 3)), _group(url, 5))


def file_name(path: Column) -> Column:
    """Last segment of a path or URL path."""
    return F.substring_index(path, "/", -1)


def federation_code(url: Column, pattern: str) -> Column:
    """Federation code in a URL (``9`` padded to ``09``; ranges kept), or NULL."""
    code = F.nullif(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.when(F.length(code) == 1, F.lpad(code, 2, "0")).otherwise(code)
