"""URL expressions, evaluated in the JVM as ordinary Column expressions.

* ``form_encode`` turns a keyword into the query-string form a search box
  sends: UTF-8, ASCII letters, digits and ``_ . - ~`` kept, a space becomes a
  configurable token, every other byte ``%XX`` in upper-case hex.
* ``resolve_url`` is RFC 3986 section 5.2 reference resolution (with dot
  segment removal) and drops the fragment, so a link read from a page can be
  joined against the page store by exact URL.
* ``host_of`` is the lower-cased host of an absolute URL, null when the URL
  has no authority (``mailto:``, ``about:blank``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3986 appendix B, split into the pieces we need.
_SCHEME = r"^([^:/?#]+):"
_AUTHORITY = r"^(?:[^:/?#]+:)?//([^/?#]*)"
_PATH = r"^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)"
_QUERY = r"^[^?#]*\?([^#]*)"
_HAS_SCHEME = r"^[^:/?#]+:"
_HAS_AUTHORITY = r"^(?:[^:/?#]+:)?//"
_HAS_QUERY = r"^[^#]*\?"
_DOT_SEGMENT = r"(^|/)\.\.?(/|$)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def form_encode(keyword, space_token) -> Column:
    """Form-encode ``keyword``; a space becomes ``space_token`` (``+`` or ``%20``).

    ``keyword`` is a column name or Column; ``space_token`` a literal string or
    a Column (null means ``+``).

    ``url_encode`` already encodes UTF-8 bytes as upper-case ``%XX`` and turns
    a space into ``+`` (a literal ``+`` becomes ``%2B``), so only ``~`` and
    ``*`` differ from the form rules and are fixed up afterwards.
    """
    encoded = F.url_encode(_col(keyword))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    token = F.lit(space_token) if isinstance(space_token, str) else space_token
    return F.replace(encoded, F.lit("+"), F.coalesce(token, F.lit("+")))


def fill_template(template, **values) -> Column:
    """Replace ``{name}`` placeholders of a URL template with column values."""
    out = _col(template)
    for name, value in values.items():
        out = F.replace(out, F.lit("{" + name + "}"), value)
    return out


def _remove_dot_segments(path: Column) -> Column:
    """RFC 3986 5.2.4 as a fold over path segments.

    The output is kept as pieces: a rootless path's first segment without a
    slash, every later segment with its leading slash. ``..`` drops the last
    piece, ``.`` is skipped, and either one as the final segment leaves a
    trailing slash. A rootless path first loses leading ``./`` and ``../``.
    """
    rootless = F.regexp_replace(path, r"^(?:\.\.?/)+", "")
    absolute = path.startswith("/")
    segs = F.when(absolute, F.split(path, "/", -1)).otherwise(F.split(rootless, "/", -1))
    start = F.when(absolute, F.array().cast("array<string>")).otherwise(F.slice(segs, 1, 1))
    tokens = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(1)))
    pieces = F.aggregate(
        tokens,
        start,
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(F.concat(F.lit("/"), s)))),
    )
    trailing = (F.size(segs) > 1) & F.element_at(segs, -1).isin(".", "..")
    pieces = F.when(trailing, F.concat(pieces, F.array(F.lit("/")))).otherwise(pieces)
    cleaned = F.when(~absolute & rootless.isin(".", ".."), F.lit("")).otherwise(F.array_join(pieces, ""))
    return F.when(path.rlike(_DOT_SEGMENT), cleaned).otherwise(path)


def resolve_url(base, ref) -> Column:
    """Resolve ``ref`` against ``base`` (RFC 3986 5.2.2) without the fragment.

    Most links are absolute or root-relative without dot segments; those take
    a short path of two string operations, and only the rest go through the
    full algorithm (``CASE`` evaluates one branch per row).
    """
    base, ref = _col(base), _col(ref)
    no_fragment = F.regexp_extract(ref, r"^([^#]*)", 1)
    origin = F.regexp_extract(base, r"^([^:/?#]+://[^/?#]*)", 1)
    plain = ~F.regexp_extract(no_fragment, _PATH, 1).rlike(_DOT_SEGMENT)
    return (
        F.when(ref.rlike(_HAS_SCHEME) & plain, no_fragment)
        .when(ref.startswith("/") & ~ref.startswith("//") & (origin != "") & plain, F.concat(origin, no_fragment))
        .otherwise(_resolve_full(base, ref))
    )


def _resolve_full(base: Column, ref: Column) -> Column:
    r_has_scheme = ref.rlike(_HAS_SCHEME)
    r_has_auth = ref.rlike(_HAS_AUTHORITY)
    r_has_query = ref.rlike(_HAS_QUERY)
    r_scheme = F.regexp_extract(ref, _SCHEME, 1)
    r_auth = F.regexp_extract(ref, _AUTHORITY, 1)
    r_path = F.regexp_extract(ref, _PATH, 1)
    r_query = F.regexp_extract(ref, _QUERY, 1)

    b_has_auth = base.rlike(_HAS_AUTHORITY)
    b_has_query = base.rlike(_HAS_QUERY)
    b_scheme = F.regexp_extract(base, _SCHEME, 1)
    b_auth = F.regexp_extract(base, _AUTHORITY, 1)
    b_path = F.regexp_extract(base, _PATH, 1)
    b_query = F.regexp_extract(base, _QUERY, 1)

    # merge(): base path up to its last "/", or "/" under an empty base path
    # that has an authority.
    merged = F.when(
        b_has_auth & (b_path == ""), F.concat(F.lit("/"), r_path)
    ).otherwise(F.concat(F.regexp_extract(b_path, r"^(.*/)?", 1), r_path))

    t_scheme = F.when(r_has_scheme, r_scheme).otherwise(b_scheme)
    use_ref_auth = r_has_scheme | r_has_auth
    t_has_auth = F.when(use_ref_auth, r_has_auth).otherwise(b_has_auth)
    t_auth = F.when(use_ref_auth, r_auth).otherwise(b_auth)
    t_path = (
        F.when(use_ref_auth, _remove_dot_segments(r_path))
        .when(r_path == "", b_path)
        .when(r_path.startswith("/"), _remove_dot_segments(r_path))
        .otherwise(_remove_dot_segments(merged))
    )
    keep_base_query = ~use_ref_auth & (r_path == "") & ~r_has_query
    t_has_query = F.when(keep_base_query, b_has_query).otherwise(r_has_query)
    t_query = F.when(keep_base_query, b_query).otherwise(r_query)

    return F.concat(
        F.when(t_scheme != "", F.concat(t_scheme, F.lit(":"))).otherwise(F.lit("")),
        F.when(t_has_auth, F.concat(F.lit("//"), t_auth)).otherwise(F.lit("")),
        t_path,
        F.when(t_has_query, F.concat(F.lit("?"), t_query)).otherwise(F.lit("")),
    )


def strip_fragment(url) -> Column:
    return F.regexp_extract(_col(url), r"^([^#]*)", 1)


def host_of(url) -> Column:
    """Lower-cased host of ``url`` (userinfo and port removed), null if none."""
    auth = F.regexp_extract(_col(url), r"^[^:/?#]+://([^/?#]*)", 1)
    host = F.lower(F.regexp_extract(auth, r"^(?:[^@]*@)?(\[[^\]]*\]|[^:]*)", 1))
    return F.when(host != "", host)


def web_host_of(url) -> Column:
    """Host of an http or https URL only (scheme compared without case)."""
    u = _col(url)
    return F.when(F.lower(u).rlike(r"^https?://"), host_of(u))


def within_domains(host, domains) -> Column:
    """True when ``host`` equals an allowed domain or is a subdomain of one.

    ``domains`` is an ``array<string>`` column; hosts and domains are compared
    without case, and ``example.org.example.net`` is not within ``example.org``.
    """
    h = F.lower(_col(host))
    return F.coalesce(
        F.exists(
            _col(domains),
            lambda d: (h == F.lower(d)) | h.endswith(F.concat(F.lit("."), F.lower(d))),
        ),
        F.lit(False),
    )


def url_path(url) -> Column:
    return F.regexp_extract(_col(url), _PATH, 1)


def last_segment_id(url) -> Column:
    """The last path segment of ``url`` up to its first dot (a posting id)."""
    seg = F.substring_index(url_path(url), "/", -1)
    return F.substring_index(seg, ".", 1)
