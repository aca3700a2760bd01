"""Plain-Python versions of the contact jobs, written from their definitions.

They load the tables with DuckDB, loop over pages one by one and use Python's
``re`` (ASCII mode), an RFC 3986 resolver written here, and the path
evaluator of ``gleaner.functions.html`` with explicit positional paths. The
Spark jobs are compared against them.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb

from gleaner.functions import html as H

NARROW = re.compile(r"(\w+@[a-zA-Z_]+?\.[a-zA-Z]{2,6})", re.ASCII)
DIGITS = re.compile(r"(\w+@[a-zA-Z0-9_]+?\.[a-zA-Z]{2,6})", re.ASCII)
LABELLED = re.compile(r"\w+:\D([A-Za-z0-9-]+)", re.ASCII)
SLASH = re.compile(r"(\d{1,2}\/\d{1,2}\/\d{4})", re.ASCII)
ISO = re.compile(r"(\d{4}\-\d{1,2}\-\d{1,2})", re.ASCII)
URI = re.compile(r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?")
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def load(folder: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, table + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def usable_pages(folder: str) -> list[dict]:
    seen, out = set(), []
    for p in load(folder, "web_pages"):
        if p["http_status"] is not None and 200 <= p["http_status"] <= 299 and p["html"] is not None:
            if p["page_id"] not in seen:
                seen.add(p["page_id"])
                out.append(p)
    return out


def entries(folder: str) -> set:
    out = set()
    for r in load(folder, "contact_ledger"):
        e = r["line"].strip(" \t\r\n\f\v")
        if e:
            out.add(e)
    return out


def sites(folder: str) -> list[dict]:
    return sorted(load(folder, "job_sites"), key=lambda s: s["site_id"])


def site_of(folder: str, shape: str) -> dict:
    return next(s for s in sites(folder) if s["shape"] == shape)


def keywords(folder: str) -> list[dict]:
    return load(folder, "search_keywords")


def form_encode(keyword: str, space: str) -> str:
    out = []
    for b in keyword.encode("utf-8"):
        c = chr(b)
        if c == " ":
            out.append(space)
        elif b < 128 and (c.isalnum() or c in "_.-~"):
            out.append(c)
        else:
            out.append("%%%02X" % b)
    return "".join(out)


def seeds(site: dict, kws: list[dict], host: str | None = None) -> dict:
    out = {}
    for k in kws:
        url = site["search_template"].replace("{kw}", form_encode(k["keyword"], site["space_token"] or "+"))
        if host is not None:
            url = url.replace("{site}", "http://" + host)
        out[url] = k["keyword_id"]
    return out


def remove_dot_segments(path: str) -> str:
    out: list[str] = []
    inp = path
    while inp:
        if inp.startswith("../"):
            inp = inp[3:]
        elif inp.startswith("./"):
            inp = inp[2:]
        elif inp.startswith("/./"):
            inp = inp[2:]
        elif inp == "/.":
            inp = "/"
        elif inp.startswith("/../"):
            inp = inp[3:]
            if out:
                out.pop()
        elif inp == "/..":
            inp = "/"
            if out:
                out.pop()
        elif inp in (".", ".."):
            inp = ""
        else:
            m = re.match(r"^(/?[^/]*)", inp)
            seg = m.group(1)
            out.append(seg)
            inp = inp[len(seg):]
    return "".join(out)


def resolve(base: str, ref: str) -> str:
    """RFC 3986 section 5.2 without the fragment."""
    b, r = URI.match(base), URI.match(ref)
    if r.group(2) is not None:
        scheme, auth, path, query = r.group(2), r.group(4), remove_dot_segments(r.group(5)), r.group(7)
    else:
        if r.group(4) is not None:
            auth, path, query = r.group(4), remove_dot_segments(r.group(5)), r.group(7)
        else:
            if r.group(5) == "":
                path = b.group(5)
                query = r.group(7) if r.group(7) is not None else b.group(7)
            else:
                if r.group(5).startswith("/"):
                    path = remove_dot_segments(r.group(5))
                else:
                    if b.group(4) is not None and b.group(5) == "":
                        merged = "/" + r.group(5)
                    else:
                        merged = b.group(5)[: b.group(5).rfind("/") + 1] + r.group(5)
                    path = remove_dot_segments(merged)
                query = r.group(7)
            auth = b.group(4)
        scheme = b.group(2)
    out = ""
    if scheme is not None:
        out += scheme + ":"
    if auth is not None:
        out += "//" + auth
    out += path
    if query is not None:
        out += "?" + query
    return out


def host(url: str):
    m = URI.match(url)
    auth = m.group(4) if m.group(2) is not None else None
    if not auth:
        return None
    auth = auth.rsplit("@", 1)[-1] if "@" in auth else auth
    h = auth if auth.startswith("[") else auth.split(":", 1)[0]
    return h.lower() or None


def within(h, domains) -> bool:
    if h is None:
        return False
    return any(h == d.lower() or h.endswith("." + d.lower()) for d in domains)


def parse_dmy(raw):
    try:
        return dt.datetime.strptime(raw, "%d-%b-%Y").date() if raw else None
    except ValueError:
        return None


def parse_slash(raw):
    try:
        return dt.datetime.strptime(raw, "%m/%d/%Y").date() if raw else None
    except ValueError:
        return None


def first(values):
    return values[0] if values else None


def zipped_last(hrefs, texts):
    n = min(len(hrefs), len(texts))
    last = {}
    for i in range(n):
        last[hrefs[i]] = (i + 1, texts[i])
    return last


# ---------------------------------------------------------------- jobs


def dated_search(folder: str, as_of: dt.date) -> set:
    site, pages, known = site_of(folder, "dated_search"), usable_pages(folder), entries(folder)
    seed = seeds(site, keywords(folder))
    rows = '//*[@id="resultswrapper"]/section/div/div/div/div'
    targets = set()
    for p in pages:
        if p["url"] in seed:
            root = H.parse_html(p["html"])
            pairs = zipped_last(H.select(root, rows + "/a/@href", p["html"]), H.select(root, rows + "/span/text()", p["html"]))
            for href, (_, text) in pairs.items():
                m = LABELLED.search(text)
                if m and parse_dmy(m.group(1)) == as_of:
                    t = resolve(p["url"], href)
                    if within(host(t), site["allowed_domains"]):
                        targets.add(t)
    found = {}
    for p in pages:
        if p["url"] in targets:
            m = NARROW.search(p["html"])
            if m:
                found[m.group(1)] = min(found.get(m.group(1), p["url"]), p["url"])
    return {(e, u) for e, u in found.items() if e not in known}


def undated_search(folder: str) -> set:
    site, pages, known = site_of(folder, "undated_search"), usable_pages(folder), entries(folder)
    seed = seeds(site, keywords(folder))
    targets = set()
    for p in pages:
        if p["url"] in seed:
            root = H.parse_html(p["html"])
            for href in H.select(root, '//*[@class="results_title"]/a/@href', p["html"]):
                t = resolve(p["url"], href)
                if within(host(t), site["allowed_domains"]):
                    targets.add(t)
    found = {}
    for p in pages:
        if p["url"] in targets:
            m = NARROW.search(p["html"])
            if m:
                found[m.group(1)] = min(found.get(m.group(1), p["url"]), p["url"])
    return {(e, u) for e, u in found.items() if e not in known}


def paged_search(folder: str, as_of: dt.date) -> set:
    site, pages, known = site_of(folder, "paged_search"), usable_pages(folder), entries(folder)
    blocked = {r["address"] for r in load(folder, "blocked_addresses")}
    seed = seeds(site, keywords(folder))
    main = '//*[@id="main-content"]'
    result_urls = set()
    for p in pages:
        if p["url"] in seed:
            root = H.parse_html(p["html"])
            v = first(H.select(root, main + "/div[3]/div/text()", p["html"]))
            tokens = v.split() if v else []
            n = int(tokens[-1]) if tokens and re.fullmatch(r"[+-]?\d+", tokens[-1]) else 0
            result_urls.update(p["url"] + "&page=" + str(i) for i in range(1, n + 1))
    targets = set()
    for p in pages:
        if p["url"] in result_urls:
            root = H.parse_html(p["html"])
            hrefs = H.select(root, main + "/div/div/div/h4/a/@href", p["html"])
            dates = [d for t in H.select(root, main + "/div[2]/div/div/div/footer/span/text()", p["html"]) for d in SLASH.findall(t)]
            for href, (_, d) in zipped_last(hrefs, dates).items():
                if parse_slash(d) == as_of:
                    t = resolve(p["url"], href)
                    if within(host(t), site["allowed_domains"]):
                        targets.add(t)
    found = {}
    for p in pages:
        if p["url"] in targets:
            for e in NARROW.findall(p["html"]):
                if e not in blocked:
                    found[e] = min(found.get(e, p["url"]), p["url"])
    return {(e, u) for e, u in found.items() if e not in known}


def inline_board(folder: str, as_of: dt.date, days_back: int = 0) -> set:
    site, pages, known = site_of(folder, "inline_board"), usable_pages(folder), entries(folder)
    day = as_of - dt.timedelta(days=days_back)
    found = {}
    for p in pages:
        if p["url"] in site["start_urls"]:
            root = H.parse_html(p["html"])
            for i in range(1, site["row_limit"] + 1):
                row = f'//*[@id="mainContent"]/div[{i}]'
                spans = H.select(root, row + "/span/text()", p["html"])
                dates = [d for t in spans for d in SLASH.findall(t)]
                if not dates or parse_slash(dates[0]) != day:
                    continue
                for t in H.select(root, row + "/div/text()", p["html"]):
                    for e in DIGITS.findall(t):
                        found[e] = min(found.get(e, p["page_id"]), p["page_id"])
    return {(e, pid) for e, pid in found.items() if e not in known}


def month_day(raw, as_of: dt.date):
    if raw is None:
        return None
    text = raw.strip()
    m = re.fullmatch(r"([A-Z][a-z]{2}) ([0-9]{1,2})", text)
    if not m or m.group(1) not in MONTHS:
        return None
    month, day = MONTHS.index(m.group(1)) + 1, int(m.group(2))
    year = as_of.year - (1 if (month, day) > (as_of.month, as_of.day) else 0)
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def classifieds(folder: str, as_of: dt.date) -> set:
    site, pages, known = site_of(folder, "classifieds"), usable_pages(folder), entries(folder)
    step = site["page_step"]
    toc = '//*[@id="toc_rows"]'
    by_url: dict[str, list] = {}
    for p in pages:
        by_url.setdefault(p["url"], []).append(p)
    regions = set()
    for p in pages:
        if p["url"] in site["start_urls"]:
            root = H.parse_html(p["html"])
            for href in H.select(root, '//*[@id="pagecontainer"]/section/div/div/ul/li/a/@href', p["html"]):
                h = host(resolve(p["url"], href))
                if within(h, site["allowed_domains"]):
                    regions.add(h)
    seed_urls = set()
    for r in regions:
        seed_urls.update(seeds(site, keywords(folder), host=r))

    def total_of(p):
        v = first(H.select(H.parse_html(p["html"]), toc + "/div[1]/div/span[2]/span[3]/span/text()", p["html"]))
        v = v.strip() if v else v
        return int(v) if v and re.fullmatch(r"[+-]?\d+", v) else None

    def range_of(p):
        v = first(H.select(H.parse_html(p["html"]), toc + "/div[1]/div/span[2]/span[1]/text()", p["html"]))
        m = re.search(r"(\d+)\D+(\d+)", v or "")
        return int(m.group(2)) - int(m.group(1)) + 1 if m else None

    to_read = []  # (page, rows)
    for p in pages:
        if p["url"] in seed_urls:
            n = total_of(p)
            if n is None:
                continue
            if n <= step:
                to_read.append((p, n))
            else:
                for o in range(0, n, step):
                    u = p["url"] if o == 0 else p["url"] + "&s=" + str(o)
                    for q in by_url.get(u, []):
                        to_read.append((q, range_of(q)))
    targets = set()
    for p, n in to_read:
        if not n:
            continue
        root = H.parse_html(p["html"])
        for i in range(1, n + 1):
            row = toc + f"/div[2]/p[{i}]"
            href = first(H.select(root, row + "/span[2]/a/@href", p["html"]))
            if href is None:
                continue
            t = resolve(p["url"], href)
            if not within(host(t), site["allowed_domains"]):
                continue
            posted = month_day(first(H.select(root, row + "/span[2]/span/text()", p["html"])), as_of)
            if posted is not None:
                if posted == as_of:
                    targets.add(t)
                continue
            for q in by_url.get(t, []):
                qroot = H.parse_html(q["html"])
                base = '//*[@id="pagecontainer"]/section/section[2]/div[2]'
                got = None
                for path in (base + "/p[3]/time/text()", base + "/p[2]/time/text()"):
                    ms = [m for v in H.select(qroot, path, q["html"]) for m in ISO.findall(v)]
                    if ms:
                        try:
                            y, mo, d = (int(x) for x in ms[0].split("-"))
                            got = dt.date(y, mo, d)
                        except ValueError:
                            got = None
                        break
                if got == as_of:
                    targets.add(t)
    found = set()
    for t in targets:
        pid = re.sub(r"\..*$", "", re.sub(r"^.*/", "", URI.match(t).group(5)))
        reply = "http://" + host(t) + "/reply/" + pid
        for q in by_url.get(reply, []):
            v = first(H.select(H.parse_html(q["html"]), "//div/ul//input/@value", q["html"]))
            if v is not None:
                found.add(v)
    return {e for e in found if e not in known}


# ---------------------------------------------------------------- reports


def links(folder: str) -> list[tuple]:
    """(page_id, page url, pos, href) for every a/@href of every usable page."""
    out = []
    for p in usable_pages(folder):
        for i, h in enumerate(H.select(H.parse_html(p["html"]), "//a/@href", p["html"]), 1):
            out.append((p["page_id"], p["url"], i, h))
    return out


def frontier(folder: str) -> dict:
    """Resolved target -> set of linking page urls."""
    out: dict = {}
    for _, url, _, h in links(folder):
        out.setdefault(resolve(url, h), set()).add(url)
    return out


def on_site(p: dict, site: dict) -> bool:
    return within(host(p["url"]), site["allowed_domains"])


def zipped_listings(folder: str) -> set:
    site = site_of(folder, "dated_search")
    seed = seeds(site, keywords(folder))
    rows = '//*[@id="resultswrapper"]/section/div/div/div/div'
    out = set()
    for p in usable_pages(folder):
        if p["url"] in seed:
            root = H.parse_html(p["html"])
            pairs = zipped_last(H.select(root, rows + "/a/@href", p["html"]), H.select(root, rows + "/span/text()", p["html"]))
            for href, (pos, text) in pairs.items():
                m = LABELLED.search(text)
                out.add((p["page_id"], href, pos, m.group(1) if m else None))
    return out


def paged_listing_pairs(folder: str) -> set:
    site = site_of(folder, "paged_search")
    seed = seeds(site, keywords(folder))
    main = '//*[@id="main-content"]'
    out = set()
    for p in usable_pages(folder):
        m = re.fullmatch(r"(.*)&page=(\d+)", p["url"])
        if m and m.group(1) in seed and int(m.group(2)) >= 1:
            root = H.parse_html(p["html"])
            hrefs = H.select(root, main + "/div/div/div/h4/a/@href", p["html"])
            dates = [d for t in H.select(root, main + "/div[2]/div/div/div/footer/span/text()", p["html"]) for d in SLASH.findall(t)]
            for href, (pos, d) in zipped_last(hrefs, dates).items():
                out.add((p["page_id"], href, pos, d, parse_slash(d)))
    return out


def board_pages(folder: str) -> list[dict]:
    site = site_of(folder, "inline_board")
    return [p for p in usable_pages(folder) if p["url"] in site["start_urls"]], site


def board_row_emails(folder: str) -> set:
    pages, site = board_pages(folder)
    out = set()
    for p in pages:
        root = H.parse_html(p["html"])
        for i in range(1, site["row_limit"] + 1):
            row = f'//*[@id="mainContent"]/div[{i}]'
            dates = [d for t in H.select(root, row + "/span/text()", p["html"]) for d in SLASH.findall(t)]
            emails = [e for t in H.select(root, row + "/div/text()", p["html"]) for e in DIGITS.findall(t)]
            for j, e in enumerate(emails, 1):
                out.add((p["page_id"], i, j, e, dates[0] if dates else None))
    return out


def board_date_matches(folder: str) -> set:
    pages, _ = board_pages(folder)
    out = set()
    for p in pages:
        texts = H.select(H.parse_html(p["html"]), '//*[@id="mainContent"]/div/span/text()', p["html"])
        for j, d in enumerate([d for t in texts for d in SLASH.findall(t)], 1):
            out.add((p["page_id"], j, d))
    return out


def target_day_board_rows(folder: str, day: dt.date) -> set:
    pages, site = board_pages(folder)
    out = set()
    for p in pages:
        root = H.parse_html(p["html"])
        for i in range(1, site["row_limit"] + 1):
            dates = [d for t in H.select(root, f'//*[@id="mainContent"]/div[{i}]/span/text()', p["html"]) for d in SLASH.findall(t)]
            if dates and parse_slash(dates[0]) == day:
                out.add((p["page_id"], i, day))
    return out


def board_new_rows(folder: str) -> set:
    pages, site = board_pages(folder)
    pages = sorted(pages, key=lambda p: (p["fetched_at"], p["page_id"]))
    seen, out = set(), set()
    for p in pages:
        root = H.parse_html(p["html"])
        marks = []
        for i in range(1, site["row_limit"] + 1):
            marks += H.select(root, f'//*[@id="mainContent"]/div[{i}]', p["html"])
        new = sum(1 for m in marks if m not in seen)
        seen.update(marks)
        out.add((p["page_id"], p["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None), len(marks), new))
    return out


def classifieds_p_rows(folder: str) -> list[tuple]:
    """(page, pos, href, date_raw) of every p of the classifieds result list."""
    site = site_of(folder, "classifieds")
    toc = '//*[@id="toc_rows"]'
    out = []
    for p in usable_pages(folder):
        if not on_site(p, site):
            continue
        root = H.parse_html(p["html"])
        n = len(H.select(root, toc + "/div[2]/p", p["html"]))
        for i in range(1, n + 1):
            row = toc + f"/div[2]/p[{i}]"
            out.append((p, i, first(H.select(root, row + "/span[2]/a/@href", p["html"])),
                        first(H.select(root, row + "/span[2]/span/text()", p["html"]))))
    return out


def reply_urls(folder: str) -> set:
    out = set()
    for p, i, href, _ in classifieds_p_rows(folder):
        if href is not None:
            t = resolve(p["url"], href)
            pid = re.sub(r"\..*$", "", re.sub(r"^.*/", "", URI.match(t).group(5)))
            h = host(t)
            out.add((p["page_id"], i, href, pid, None if h is None else "http://" + h + "/reply/" + pid))
    return out


def bad_date_routes(folder: str) -> set:
    out = set()
    for p, i, href, raw in classifieds_p_rows(folder):
        if href is not None:
            ok = raw is not None and re.fullmatch(r"(%s) [0-9]{1,2}" % "|".join(MONTHS), raw.strip(" \t\r\n\f\v"))
            out.add((p["page_id"], i, resolve(p["url"], href), "listing" if ok else "detail"))
    return out


def classifieds_row_dates(folder: str, as_of: dt.date) -> set:
    return {(p["page_id"], i, raw, month_day(raw, as_of)) for p, i, _, raw in classifieds_p_rows(folder) if raw is not None}


def detail_page_dates(folder: str) -> set:
    site = site_of(folder, "classifieds")
    base = '//*[@id="pagecontainer"]/section/section[2]/div[2]'
    out = set()
    for p in usable_pages(folder):
        if not on_site(p, site):
            continue
        root = H.parse_html(p["html"])
        for path, source in ((base + "/p[3]/time/text()", "p3"), (base + "/p[2]/time/text()", "p2")):
            ms = [m for v in H.select(root, path, p["html"]) for m in ISO.findall(v)]
            if ms:
                try:
                    y, mo, d = (int(x) for x in ms[0].split("-"))
                    out.add((p["page_id"], p["url"], dt.date(y, mo, d), source))
                except ValueError:
                    pass
                break
    return out


def reply_form_address(folder: str) -> set:
    site = site_of(folder, "classifieds")
    out = set()
    for p in usable_pages(folder):
        if on_site(p, site) and URI.match(p["url"]).group(5).startswith("/reply/"):
            v = first(H.select(H.parse_html(p["html"]), "//div/ul//input/@value", p["html"]))
            if v is not None:
                out.add((p["page_id"], p["url"], v))
    return out


def office_records(folder: str) -> set:
    site = site_of(folder, "directory")
    pages = usable_pages(folder)
    kept = set()
    for p in pages:
        if p["url"] in site["start_urls"]:
            for h in H.select(H.parse_html(p["html"]), "//a/@href", p["html"]):
                t = resolve(p["url"], h)
                if within(host(t), site["allowed_domains"]) and re.search(site["allow_pattern"], t):
                    kept.add(t)
    paths = ["//span[@id='lblDescription']/text()", "//span[@id='lblJurisdictionType']",
             "//span[@id='lblUmbrellaAgency']/text()", "//span[@id='lblContact']/p/text()",
             "//span[@id='lblContacts']/p/a/@href"]
    out = set()
    for p in pages:
        if p["url"] in kept:
            root = H.parse_html(p["html"])
            out.add((p["page_id"], p["url"], *(tuple(H.select(root, x, p["html"])) for x in paths)))
    return out


def seed_pages_classifieds(folder: str):
    """(page, host as written, keyword_id, total) for regional search pages."""
    site = site_of(folder, "classifieds")
    kws = keywords(folder)
    toc = '//*[@id="toc_rows"]'
    out = []
    for p in usable_pages(folder):
        m = re.match(r"^http://([^/?#]+)/", p["url"])
        if not m or not within(m.group(1).lower(), site["allowed_domains"]):
            continue
        hit = seeds(site, kws, host=m.group(1)).get(p["url"])
        if hit is None:
            continue
        v = first(H.select(H.parse_html(p["html"]), toc + "/div[1]/div/span[2]/span[3]/span/text()", p["html"]))
        v = v.strip() if v else v
        total = int(v) if v and re.fullmatch(r"[+-]?\d+", v) else None
        out.append((p, m.group(1), hit, total))
    return out


def count_routes(folder: str) -> set:
    step = site_of(folder, "classifieds")["page_step"]
    return {(p["page_id"], p["url"], t, "in_place" if t <= step else "paginate")
            for p, _, _, t in seed_pages_classifieds(folder) if t is not None}


def offset_page_urls(folder: str) -> set:
    step = site_of(folder, "classifieds")["page_step"]
    out = set()
    for p, _, _, t in seed_pages_classifieds(folder):
        if t is not None and t > step:
            for o in range(0, t, step):
                out.add((p["page_id"], o, p["url"] if o == 0 else p["url"] + "&s=" + str(o)))
    return out


def classifieds_keyword_totals(folder: str) -> set:
    best: dict = {}
    for p, h, k, t in seed_pages_classifieds(folder):
        if t is None:
            continue
        key = (h, k)
        n, top = best.get(key, (0, None))
        cand = (p["fetched_at"], p["page_id"], t)
        best[key] = (n + 1, cand if top is None or cand[:2] > top[:2] else top)
    return {(h, k, top[2], n) for (h, k), (n, top) in best.items()}


def page_number_urls(folder: str) -> set:
    site = site_of(folder, "paged_search")
    seed = seeds(site, keywords(folder))
    out = set()
    for p in usable_pages(folder):
        if p["url"] in seed:
            v = first(H.select(H.parse_html(p["html"]), '//*[@id="main-content"]/div[3]/div/text()', p["html"]))
            tok = v.split()[-1] if v and v.split() else None
            n = int(tok) if tok and re.fullmatch(r"[+-]?\d+", tok) else 0
            out.update((p["page_id"], i, p["url"] + "&page=" + str(i)) for i in range(1, n + 1))
    return out


def crawl_reach(folder: str) -> set:
    pages = usable_pages(folder)
    stored = {p["url"] for p in pages}
    edges: dict = {}
    for _, url, _, h in links(folder):
        edges.setdefault(url, []).append(resolve(url, h))
    kws = keywords(folder)
    out = set()
    for s in sites(folder):
        depth0 = set(s["start_urls"])
        t = s["search_template"]
        if t and "{kw}" in t and "{site}" not in t:
            depth0 |= set(seeds(s, kws))
        reached = {u: 0 for u in depth0}
        level, d = set(depth0), 0
        while level:
            nxt = set()
            for u in level:
                for v in edges.get(u, []):
                    if within(host(v), s["allowed_domains"]) and v not in reached:
                        nxt.add(v)
            d += 1
            for v in nxt:
                reached[v] = d
            level = nxt
        out.update((s["site_id"], u, dd, u in stored) for u, dd in reached.items())
    return out
