"""Neighbours, components and tool calls; all vectors and calls are made up for the tests."""

import json

import numpy as np
from pyspark.sql import functions as F

from inkstream.llm.components import connected_components
from inkstream.llm.neighbours import nearest_neighbours
from inkstream.llm.tool_calls import link_tool_calls


def test_neighbours_of_most_queries_are_the_nearest(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(size=(600, 24))]
    vectors[100:130] = [vectors[100]] * 30
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [1.0, 2.5]]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<double>").repartition(3)
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    x, right = np.array(vectors), 0
    for q in range(0, 600, 20):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [i for i in sorted(range(600), key=lambda i: (distance[i], i)) if i != q][:10]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r["score"] - distance[r["vec_id"]]) < 1e-12 for r in own)
        right += len({r["vec_id"] for r in own} & set(best))
    assert right >= 0.9 * 300
    few = nearest_neighbours(table.where("vec_id in (605, 606)"), F.lit(True)).collect()
    assert {(r["query_id"], r["vec_id"]) for r in few} == {(605, 606), (606, 605)}


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(50, 50), (None, 3)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, "a", "add", '{"y": 2, "x": 1}', None), (1, "b", "add", '{"x": "1", "z": 0}', "a"), (1, "c", "add", "{x", "b"),
        (1, "d", "sub", "{}", "e"), (1, "e", "sub", "{}", "d"), (1, "a", "add", '{"y": 2, "x": 1}', None), (2, "b", "add", '{"x":1,"y":1}', "zz"),
        (None, "n", "add", "{}", None),
    ]
    results = [(1, "a", '{"b": 1, "a": [1, 2]}'), (1, "b", "fine"), (1, "b", "other"), (1, "lost", None), (2, "b", "3")]
    tools = "SELECT 'add' name, map('x', named_struct('type', 'integer', 'required', true), 'y', named_struct('type', 'number', 'required', true)) parameters"
    rows = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"), spark.sql(tools),
    ).collect()
    got = {(r["conv_id"], r["call_id"]): (r["level"], r["errors"]) for r in rows}
    assert got == {
        (1, "a"): (0, []),
        (1, "b"): (1, ["repeated result", "missing y", "type of x", "unknown z"]),
        (1, "c"): (2, ["no result", "unreadable arguments"]),
        (1, "d"): (None, ["no result", "circular", "unknown tool"]),
        (1, "e"): (None, ["no result", "circular", "unknown tool"]),
        (1, "lost"): (None, ["no call"]),
        (2, "b"): (0, []),
    }
    text = next(r["json"] for r in rows if r["call_id"] == "a")
    assert text == json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"))
    assert json.loads(text) == {"id": "a", "name": "add", "arguments": {"x": 1, "y": 2}, "result": {"a": [1, 2], "b": 1}}
