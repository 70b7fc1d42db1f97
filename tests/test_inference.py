"""Fields inferred from JSON bodies, compared with plain Python."""

import json

import pytest
from brute import tokens

from docweave.catalogue import CATALOGUE
from docweave.operators.inference import declared_paths, inferred_fields, with_value
from docweave.operators.versioning import live
from docweave.plans import change_jobs, schema_jobs

BODIES = [
    '{"a": 1, "b": {"c": "x"}, "d": [1, {"e": true}], "n": null, "o": {}, "l": []}',
    '{"a": 2.5, "b": 3, "d": [[2]], "big": 12345678901234567890, "t": "12"}',
    '{"a": 1e2, "d": [{"e": false}, 7], "n": [null], "t": "Two words", "m": 5}',
    '{"d": "text", "m": 6}', '[{"z": 1}]', "5", "{bad", None, "",
]


def leaves(text):
    """Path, whether a list is around it, and value of every scalar in a JSON object."""
    try:
        body = json.loads(text)
    except (TypeError, ValueError):
        return

    def walk(value, path, in_list):
        if isinstance(value, dict):
            for name, part in value.items():
                yield from walk(part, f"{path}.{name}" if path else name, in_list)
        elif isinstance(value, list):
            for part in value:
                yield from walk(part, path, True)
        elif value is not None:
            yield path, in_list, value

    if isinstance(body, dict):
        yield from walk(body, "", False)


def expected(bodies, declared):
    found = {}
    for i, text in enumerate(bodies):
        for path, in_list, value in leaves(text):
            entry = found.setdefault(path, [set(), set(), False])
            kind = "boolean" if isinstance(value, bool) else "long" if isinstance(value, int) and -(2**63) <= value < 2**63 else "text" if isinstance(value, str) else "double"
            entry[0].add(kind)
            entry[1].add(i)
            entry[2] |= in_list
    rows = set()
    for path, (kinds, docs, in_list) in found.items():
        kind = kinds.pop() if len(kinds) == 1 else "double" if kinds == {"long", "double"} else "text"
        rows.add((path, kind, len(docs), in_list, path in declared))
    return rows


def test_made_up_bodies(spark):
    docs = spark.createDataFrame([(str(i), b) for i, b in enumerate(BODIES)], "_id string, _source string")
    got = {tuple(r) for r in inferred_fields(docs, CATALOGUE).collect()}
    assert got == expected(BODIES, declared_paths(CATALOGUE))
    ids = lambda path, term: sorted(int(r[0]) for r in with_value(docs, path, term).collect())
    assert ids("m", "5.0") == ids("m", " 5 ") == [0 + 2] and ids("m", "five") == []
    assert ids("a", "100") == [2] and ids("a", "2.50") == [1]
    assert ids("t", "TWO") == [2] and ids("t", "12") == [1] and ids("t", None) == [] and ids("none", "x") == []
    assert ids("d.e", "true") == [0] and ids("d.e", "True") == []
    assert ids("d", "text") == [3] and ids("d", "7") == [2]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_infer_fields(spark, data_root, name):
    base = f"{data_root}/{name}"
    bodies = {r._id: r._source for r in live(change_jobs.resolved_state(spark, base)).collect()}
    got = {tuple(r) for r in schema_jobs.infer_fields(spark, base).collect()}
    assert got == expected(bodies.values(), declared_paths(CATALOGUE))
    found = {r[0] for r in schema_jobs.undeclared_field_search(spark, base).collect()}
    assert found == {k for k, b in bodies.items() if any("the" in tokens(str(v)) for p, _, v in leaves(b) if p == "memo")}
