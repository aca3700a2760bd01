"""Tolerant HTML reading for the extraction UDFs.

Spark's ``xpath`` function needs well-formed XML and fails on real pages
(void elements, entities, unclosed tags), so pages are parsed here with the
standard library's ``html.parser`` into a small tree, and a path subset is
evaluated on it. This module has no Spark code; it is called once per page
inside an Arrow-batched UDF (``gleaner.functions.select``).

Tree building follows what browsers and HTML libraries do in the common
cases: void elements have no children, a new block element closes an open
``<p>``, a new ``<li>``/``<dt>``/``<dd>``/``<tr>``/``<td>``/``<option>`` closes
the previous sibling of its kind, an end tag closes everything opened after
its start tag, a stray end tag is ignored (a stray ``</p>`` makes an empty
``p``), and ``script``, ``style``, ``title`` and ``textarea`` hold only text.
Entities are decoded in text and attribute values. Comments split text
nodes but are not selectable.

Paths: steps joined by ``/`` (child) or ``//`` (descendant), each a tag name
or ``*`` with predicates ``[@a="v"]``, ``[@a]`` or ``[n]`` (1-based, among the
step's matches per parent). A path ends in ``text()`` (each direct text node,
untrimmed), ``@attr`` (attribute values) or an element step (the element's
source markup from start tag to end tag). Results are in document order.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

# Elements that never have content.
VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav
    ol p pre section summary table ul li dd dt""".split()
)
# Start tags that close the nearest open element of the listed kinds, unless a
# listed boundary element is open closer to the top of the stack.
SIBLING_CLOSE = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
}
# Elements that hold text and entities but no markup.
TEXT_ONLY = frozenset({"title", "textarea"})
# Elements that stop a <p> from being closed by a start tag further in.
P_SCOPE = frozenset("button table td th caption html object applet marquee".split())


class Text:
    __slots__ = ("value", "order")

    def __init__(self, value: str, order: int):
        self.value = value
        self.order = order


class Element:
    __slots__ = ("tag", "attrs", "children", "order", "start", "end")

    def __init__(self, tag: str, attrs: dict, order: int, start: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.order = order
        self.start = start
        self.end = start


ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z][a-zA-Z0-9]*)(;?)(=?))")


def attributes(tag: str) -> list:
    """Names and decoded values of a start tag's attributes.

    In an attribute a named reference counts only with its semicolon, or where
    neither a letter, a digit nor ``=`` follows: ``?a=1&copy=2`` stays as it is.
    The standard parser's answer depends on the Python version.
    """
    begin = re.match(r"<[^\s/>]+", tag).end()
    found = ATTRIBUTE.findall(tag, begin)
    return [(name.lower(), REFERENCE.sub(decode_reference, double or single or bare)) for name, double, single, bare in found]


def decode_reference(found: re.Match) -> str:
    name, closed, equals = found.groups()
    if name is None or (closed and name + ";" in html5):
        return unescape(found.group().removesuffix("=")) + (equals or "")
    return found.group() if closed or equals or name not in html5 else html5[name]


class _TreeBuilder(HTMLParser):
    # Newer parsers read these elements as text themselves; here it is done below.
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.line_starts = [0]
        for m in re.finditer("\n", source):
            self.line_starts.append(m.end())
        self.counter = 0
        self.root = Element("#document", {}, 0, 0)
        self.stack = [self.root]
        self.open_at: dict = {}  # tag -> stack positions of its open elements
        self.never_closed: set = set()
        self.text_open = False

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _next(self) -> int:
        self.counter += 1
        return self.counter

    def _close_top(self, at: int):
        el = self.stack.pop()
        self.open_at[el.tag].pop()
        el.end = at

    def _close_through(self, index: int, at: int):
        while len(self.stack) > index:
            self._close_top(at)

    def _find_open(self, tags, boundary=frozenset()) -> int:
        found = self._innermost(tags)
        return found if found > self._innermost(boundary) else -1

    def _innermost(self, tags) -> int:
        return max((self.open_at[t][-1] for t in tags if self.open_at.get(t)), default=-1)

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, self_closing=False)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, self_closing=True)

    def _start(self, tag, attrs, self_closing):
        at = self._offset()
        if tag in CLOSES_P:
            i = self._find_open({"p"}, P_SCOPE)
            if i > 0:
                self._close_through(i, at)
        if tag in SIBLING_CLOSE:
            kinds, boundary = SIBLING_CLOSE[tag]
            i = self._find_open(kinds, boundary)
            if i > 0:
                self._close_through(i, at)
        source = self.get_starttag_text() or ""
        if "&" in source:
            attrs = attributes(source)
        values = {}
        for name, value in attrs:
            if name not in values:
                values[name] = "" if value is None else value
        el = Element(tag, values, self._next(), at)
        self.stack[-1].children.append(el)
        self.text_open = False
        if tag in VOID or self_closing:
            el.end = at + len(self.get_starttag_text() or "")
        else:
            self.open_at.setdefault(tag, []).append(len(self.stack))
            self.stack.append(el)
            if tag in TEXT_ONLY and self._closes_later(tag, at):
                self.set_cdata_mode(tag)

    def _closes_later(self, tag, at) -> bool:
        if tag not in self.never_closed and not re.compile(rf"</{tag}\s*>", re.I).search(self.source, at):
            self.never_closed.add(tag)
        return tag not in self.never_closed

    def handle_endtag(self, tag):
        at = self._offset()
        close = self.source.find(">", at)
        end = len(self.source) if close < 0 else close + 1
        if tag == "br":
            self._start("br", [], self_closing=True)
            return
        i = self._find_open({tag}, P_SCOPE if tag == "p" else frozenset())
        if i < 0 and tag == "p":
            empty = Element("p", {}, self._next(), at)
            empty.end = end
            self.stack[-1].children.append(empty)
            self.text_open = False
        if i > 0:
            self.text_open = False
            self._close_through(i + 1, at)
            self._close_top(end)

    def handle_data(self, data):
        if not data:
            return
        if self.cdata_elem in TEXT_ONLY:
            data = unescape(data)
        parent = self.stack[-1]
        if self.text_open and parent.children and isinstance(parent.children[-1], Text):
            parent.children[-1].value += data
        else:
            parent.children.append(Text(data, self._next()))
            self.text_open = True

    def handle_comment(self, data):
        self.text_open = False

    def handle_decl(self, decl):
        self.text_open = False

    def handle_pi(self, data):
        self.text_open = False

    def unknown_decl(self, data):
        self.text_open = False

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as a comment, whatever it holds."""
        self.text_open = False
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def parse_html(source: str) -> Element:
    """Parse ``source`` into a tree; never raises on malformed markup."""
    builder = _TreeBuilder(source)
    try:
        builder.feed(source)
        builder.close()
    except Exception:  # the parser gives up on some binary junk; keep what was built
        pass
    builder._close_through(1, len(source))
    return builder.root


# ---------------------------------------------------------------- paths

_STEP = re.compile(r"(\*|[A-Za-z_][\w.-]*)((?:\[[^\]]*\])*)$")
_PRED = re.compile(r"\[([^\]]*)\]")
_ATTR_EQ = re.compile(r"""^@([\w:.-]+)\s*=\s*(?:"([^"]*)"|'([^']*)')$""")
_ATTR_HAS = re.compile(r"^@([\w:.-]+)$")


class Path:
    """A compiled path: steps plus what the last step returns."""

    __slots__ = ("steps", "kind", "attr", "text")

    def __init__(self, steps, kind, attr, text):
        self.steps = steps
        self.kind = kind
        self.attr = attr
        self.text = text


@lru_cache(maxsize=256)
def compile_path(path: str) -> Path:
    """Compile a path; raises ``ValueError`` for syntax outside the subset."""
    text = path.strip()
    if text.startswith("//"):
        rest, axis = text[2:], "desc"
    elif text.startswith("/"):
        rest, axis = text[1:], "child"
    else:
        rest, axis = text, "child"
    parts = re.split(r"(//|/)", rest)
    tokens = [parts[0]]
    axes = [axis]
    for sep, tok in zip(parts[1::2], parts[2::2]):
        axes.append("desc" if sep == "//" else "child")
        tokens.append(tok)
    kind, attr = "element", None
    if tokens[-1] == "text()":
        kind = "text"
        tokens.pop()
        axes.pop()
    elif tokens[-1].startswith("@"):
        kind, attr = "attr", tokens[-1][1:]
        tokens.pop()
        axes.pop()
    steps = []
    for axis, tok in zip(axes, tokens):
        m = _STEP.match(tok)
        if not m:
            raise ValueError(f"unsupported path step {tok!r} in {path!r}")
        preds = []
        for p in _PRED.findall(m.group(2)):
            p = p.strip()
            if p.isdigit():
                preds.append(("pos", int(p)))
            elif (eq := _ATTR_EQ.match(p)) is not None:
                preds.append(("eq", eq.group(1), eq.group(2) if eq.group(2) is not None else eq.group(3)))
            elif (has := _ATTR_HAS.match(p)) is not None:
                preds.append(("has", has.group(1)))
            else:
                raise ValueError(f"unsupported predicate [{p}] in {path!r}")
        steps.append((axis, m.group(1).lower(), tuple(preds)))
    return Path(tuple(steps), kind, attr, text)


def _children(el: Element, name: str, preds) -> list:
    out = [c for c in el.children if isinstance(c, Element) and (name == "*" or c.tag == name)]
    for pred in preds:
        if pred[0] == "pos":
            out = out[pred[1] - 1 : pred[1]] if pred[1] >= 1 else []
        elif pred[0] == "eq":
            out = [c for c in out if c.attrs.get(pred[1]) == pred[2]]
        else:
            out = [c for c in out if pred[1] in c.attrs]
    return out


def _self_and_descendants(el: Element):
    todo = [el]
    while todo:
        node = todo.pop()
        yield node
        todo.extend(reversed([c for c in node.children if isinstance(c, Element)]))


def select_elements(context, path: Path) -> list:
    """Elements matched by ``path`` from one element or a list of them."""
    nodes = [context] if isinstance(context, Element) else list(context)
    for axis, name, preds in path.steps:
        found = {}
        for node in nodes:
            owners = _self_and_descendants(node) if axis == "desc" else (node,)
            for owner in owners:
                for c in _children(owner, name, preds):
                    found[id(c)] = c
        nodes = sorted(found.values(), key=lambda e: e.order)
    return nodes


def select(context, path, source: str) -> list:
    """String results of ``path``: text nodes, attribute values or markup."""
    p = compile_path(path) if isinstance(path, str) else path
    elements = select_elements(context, p)
    if p.kind == "attr":
        return [e.attrs[p.attr] for e in elements if p.attr in e.attrs]
    if p.kind == "text":
        texts = [c for e in elements for c in e.children if isinstance(c, Text)]
        texts.sort(key=lambda t: t.order)
        return [t.value for t in texts]
    return [source[e.start : e.end] for e in elements]


def select_rows(root: Element, container: str, row_tag: str, fields: dict, source: str, limit=None) -> list:
    """Rows ``container/row_tag[i]`` for i = 1, 2, ... (up to ``limit``).

    Row i gathers the i-th ``row_tag`` child of every container element; each
    field path is evaluated relative to those row elements. Returns a list of
    dicts ``{field: [values]}`` plus ``_markup`` (each row element's source).
    """
    containers = select_elements(root, compile_path(container))
    by_index: list[list] = []
    for c in containers:
        kids = [k for k in c.children if isinstance(k, Element) and (row_tag == "*" or k.tag == row_tag)]
        for i, k in enumerate(kids):
            if limit is not None and i >= limit:
                break
            while len(by_index) <= i:
                by_index.append([])
            by_index[i].append(k)
    rows = []
    compiled = {name: compile_path(p) for name, p in fields.items()}
    for elements in by_index:
        elements.sort(key=lambda e: e.order)
        row = {name: select(elements, p, source) for name, p in compiled.items()}
        row["_markup"] = [source[e.start : e.end] for e in elements]
        rows.append(row)
    return rows
