"""Arrow-batched UDFs that read values out of HTML pages.

Each UDF parses a page once and evaluates every requested path on the same
tree, so a job that needs several fields pays for one parse per page. Paths
are compiled on the driver first, so a bad path fails when the plan is built,
not inside a task. The helper modules are pickled by value, so executors need
no copy of this package installed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator, Tuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

import gleaner.functions.html as _html

STRINGS = T.ArrayType(T.StringType())
#: Characters of HTML after which a worker hands on the values it has read.
CHUNK_CHARS = 1 << 20
#: Pages after which it does so at the latest.
CHUNK_PAGES = 1000


def _ship_by_value():
    import sys

    cloudpickle.register_pickle_by_value(_html)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(udf):
    """Keep the optimizer from copying the UDF into a filter above it.

    A filter on a UDF's output is otherwise pushed below the projection and
    the page is parsed twice; a non-deterministic UDF is evaluated exactly
    where it is written. The parse itself is deterministic, so retried tasks
    produce the same values.
    """
    return udf.asNondeterministic()


def read_in_chunks(batches, read: Callable, kind: pa.DataType) -> Iterator[pa.Array]:
    """``read(page, ...)`` of every row of ``batches``, in order, as arrays of ``kind``.

    What is read from a page can take many times the memory of its source, so an
    array holds the values of a few pages, however many pages a batch has.
    """
    values, chars = [], 0
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for row in zip(*columns):
            source, *rest = [cell.as_py() for cell in row]
            values.append(read(source or "", *rest))
            chars += len(source or "")
            if chars >= CHUNK_CHARS or len(values) >= CHUNK_PAGES:
                yield pa.array(values, kind)
                values, chars = [], 0
    if values:
        yield pa.array(values, kind)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.StructType):
        return pa.struct([(field.name, _arrow_type(field.dataType)) for field in kind])
    return pa.list_(_arrow_type(kind.elementType)) if isinstance(kind, T.ArrayType) else pa.string()


def _per_page(read: Callable, schema: T.DataType, *columns) -> Column:
    """A column of ``schema`` with ``read(page, ...)`` of each row; a null page is read as an empty one."""
    kind = _arrow_type(schema)

    def run(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return read_in_chunks(batches, read, kind)

    return _once(F.arrow_udf(run, schema))(*[_col(c) for c in columns])


def values_schema(paths: dict) -> T.StructType:
    return T.StructType([T.StructField(name, STRINGS) for name in paths])


def select_values(html, paths: dict) -> Column:
    """A struct with one ``array<string>`` field per named path.

    A null or unparsable page gives empty lists, never an error.
    """
    if not paths:
        raise ValueError("select_values needs at least one path")
    return select_page(html, paths)


def rows_schema(fields: dict) -> T.ArrayType:
    row = T.StructType(
        [T.StructField(name, STRINGS) for name in fields] + [T.StructField("_markup", STRINGS)]
    )
    return T.ArrayType(row)


def select_rows(html, container: str, row_tag: str, fields: dict, limit=None) -> Column:
    """An array of rows ``container/row_tag[i]`` (i from 1, at most ``limit``).

    Each row is a struct of ``array<string>`` fields, evaluated relative to
    the row element, plus ``_markup``: the row element's source markup.
    """
    _html.compile_path(container)
    for p in fields.values():
        _html.compile_path(p)

    def read(source: str) -> list:
        return _html.select_rows(_html.parse_html(source), container, row_tag, fields, source, limit) if source else []

    return _per_page(read, rows_schema(fields), html)


def select_page(html, paths: dict, rows: tuple | None = None) -> Column:
    """One parse per page for both shapes: a struct with one ``array<string>``
    per named path and, when ``rows = (container, row_tag, fields, limit)``
    is given, a ``_rows`` field shaped like ``select_rows``."""
    for p in paths.values():
        _html.compile_path(p)
    schema = values_schema(paths)
    if rows is not None:
        container, row_tag, fields, limit = rows
        _html.compile_path(container)
        for p in fields.values():
            _html.compile_path(p)
        schema = schema.add("_rows", rows_schema(fields))

    def read(source: str) -> dict:
        if not source:
            return dict.fromkeys(schema.names, [])
        root = _html.parse_html(source)
        found = {name: _html.select(root, path, source) for name, path in paths.items()}
        if rows is not None:
            found["_rows"] = _html.select_rows(root, container, row_tag, fields, source, limit)
        return found

    return _per_page(read, schema, html)


def select_by_layout(html, layout, layouts: dict, rows: dict) -> Column:
    """One parse per page, reading only what its own layout has.

    ``layout`` names each page's layout. ``layouts`` has the named paths of each,
    ``rows`` for some also ``(container, row_tag, fields)`` as in ``select_rows``;
    their fields must agree. The struct has an ``array<string>`` for every
    name of any layout and ``_rows``; what a layout lacks is empty.
    """
    names = list(dict.fromkeys(name for paths in layouts.values() for name in paths))
    fields = next((list(f) for _, _, f in rows.values()), [])
    for path in [p for paths in layouts.values() for p in paths.values()] + [p for c, _, f in rows.values() for p in (c, *f.values())]:
        _html.compile_path(path)
    schema = values_schema(dict.fromkeys(names)).add("_rows", rows_schema(dict.fromkeys(fields)))

    def read(source: str, kind: str) -> dict:
        found = dict.fromkeys(schema.names, [])
        if source:
            root = _html.parse_html(source)
            found |= {name: _html.select(root, path, source) for name, path in layouts.get(kind, {}).items()}
            if kind in rows:
                container, row_tag, own = rows[kind]
                found["_rows"] = _html.select_rows(root, container, row_tag, own, source, None)
        return found

    return _per_page(read, schema, html, layout)
