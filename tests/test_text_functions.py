"""Definition parsing, secret matching, name keys and near-duplicate pairs."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from wharf.functions.definitions import client_secrets, definition_facts, name_key_py, parse_object
from wharf.operators.similarity import near_duplicate_pairs


@pytest.mark.parametrize(
    "text, ok",
    [
        ('{"a": 1}', True),
        ('  {"a": [1, 2, {"b": null}]}\n', True),
        ("{}", True),
        ('{"a": 1} x', False),  # trailing content
        ('{"a": 1}{"b": 2}', False),  # two objects
        ("[1, 2]", False),  # not an object
        ('{"a": NaN}', False),  # not JSON
        ('{"a": Infinity}', False),
        ('{"a": 01}', False),
        ("{'a': 1}", False),
        ('{"a": 1,}', False),
        ('{"a": "x', False),  # truncated
        ("", False),
        (None, False),
    ],
)
def test_strict_json_objects(text, ok):
    assert (parse_object(text) is not None) == ok


def test_definition_facts(spark):
    rows = [
        ('{"key": 5, "displayName": "A", "parts": [{"path": "p", "bytes": 3}, {"path": 1, "bytes": 2.5}, 7]}',),
        ('{"key": "5", "displayName": 2}',),
        ('{"key": 5.0, "parts": {}}',),
        ('{"key": true}',),
        ('{"key": 99999999999999999999}',),
        ("broken",),
    ]
    df = spark.createDataFrame(rows, "d string").select(definition_facts("d").alias("f")).select("f.*")
    got = [tuple(r) for r in df.collect()]
    assert got[0] == (True, True, 5, True, "A", True, ["p", None, None], [3, None, None])
    assert got[1][:5] == (True, False, None, False, None)
    assert got[2][1] is False and got[2][5] is False
    assert got[3][1] is False
    assert got[4][1] is True and got[4][2] is None
    assert got[5][0] is False


def test_client_secret_pattern(spark):
    # Made-up secrets for the test; none is a real credential.
    text = (
        '{"clientSecret": "abcdefghijklmnop1234", "CLIENTSECRET" : "short", '
        '"clientsecret":"0123456789abcdefXYZW", "other": "clientSecret", "clientSecretX": "aaaaaaaaaaaaaaaaaaaa"}'
    )
    got = spark.createDataFrame([(text,)], "d string").select(client_secrets(F.col("d")).alias("s")).first().s
    assert got == ["abcdefghijklmnop1234", "0123456789abcdefXYZW"]


def test_name_key_ignores_case_form_and_padding():
    composed, decomposed = "Café Report", "Café Report"
    assert name_key_py(f"  {composed.upper()} ") == name_key_py(decomposed) == "café report"


def jaccard(a, b):
    def shingles(t):
        tokens = re.findall(r"[^\W_]+", t.lower())
        return {" ".join(tokens[i : i + 3]) for i in range(len(tokens) - 2)}

    x, y = shingles(a), shingles(b)
    return len(x & y) / len(x | y) if x and y else None


def test_near_duplicates_against_brute_force(spark):
    # Made-up definition texts: families of edited copies plus unrelated texts.
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(words[i : i + 60]) for i in range(0, 300, 37)]
    texts = []
    for fam, t in enumerate(base):
        texts.append(t)
        toks = t.split()
        texts.append(" ".join(toks[:-2]))  # small cut
        texts.append(" ".join(toks[:30] + ["edit"] + toks[30:]))  # one insertion
        texts.append(t)  # exact copy
    rows = [(i, "Report" if i % 2 else "SemanticModel", t) for i, t in enumerate(texts)]
    items = spark.createDataFrame(rows, "item_key long, item_type string, definition string")
    got = {(r.key_a, r.key_b): r.similarity for r in near_duplicate_pairs(items, "item_key", "item_type", "definition").collect()}
    truth = {}
    for (i, ti, a), (j, tj, b) in itertools.combinations(rows, 2):
        if ti == tj:
            s = jaccard(a, b)
            if s is not None and s >= 0.7:
                truth[(min(i, j), max(i, j))] = s
    must = {p for p, s in truth.items() if s >= 0.8}
    assert must, "the made-up families must contain near duplicates"
    assert len(must & set(got)) >= 0.9 * len(must)
    for p, s in got.items():
        assert p in truth and abs(s - truth[p]) < 1e-12


def test_json_objects_beyond_the_parser_limits(spark):
    # Deliberately extreme texts, made up for this test.
    deep = '{"a": ' + "[" * 100_000 + "]" * 100_000 + ', "key": 7}'
    texts = ['{"key": ' + "9" * 5000 + "}", deep, deep[:-2], '{"displayName": "\\ud800"}', '{"a": ' + "[" * 100_000 + "}"]
    facts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", definition_facts("t").alias("f"))
    got = [r.f for r in facts.orderBy("i").collect()]
    assert [f.is_object for f in got] == [True, True, False, True, False]
    assert got[0].key_is_int and got[0].key is None and got[1].key == 7 and got[3].name_is_str
