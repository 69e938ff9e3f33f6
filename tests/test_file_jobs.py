"""Jobs that start from text files, on small files written here."""

import os

import brute
from test_wcc import random_graph
from tgraph.plans import community_queries as cq
from tgraph.plans import file_jobs


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_edge_files_are_loaded_counted_and_set_aside(spark, tmp_path):
    # made-up lines: every kind of line end, further fields, and fields that are no integers
    write(f"{tmp_path}/in/file_name=one/a.txt", "# u v\n1\t2\t50000\t50010\textra\r\n2\t3\t+50005\t70000\r3\t1\t1\t50006\n"
          "1\t4\t50001\t50002\n\n1 2 3 4\n1\t2\t3\n1\t2\t3\t 4\n1\t2\t3\t99999999999999999999\n")
    write(f"{tmp_path}/in/file_name=two/a.txt", "1\t2\t50001\t50001\n2\t3\t50002\t50002\n1\t3\t50001\t50002\n")
    rows = file_jobs.edge_file_triangle_report(spark, f"{tmp_path}/in", out_dir=f"{tmp_path}/out").collect()
    assert sorted(map(tuple, rows)) == [("one", 1, 5, 4, 1), ("two", 0, 0, 3, 0)]
    bad = spark.read.parquet(f"{tmp_path}/out/lines").where("kind = 'malformed'").select("file_name", "line").collect()
    assert sorted(map(tuple, bad)) == sorted(("one", x) for x in ("", "1 2 3 4", "1\t2\t3", "1\t2\t3\t 4", "1\t2\t3\t99999999999999999999"))


def test_detection_from_files_labels_every_vertex(spark, tmp_path):
    edges = random_graph(8) | {(40, 41)}
    write(f"{tmp_path}/edges.txt", "src\tdst\n" + "".join(f"{b}\t{a}\n" for a, b in sorted(edges)) + "7\t\n3\t3\n")
    # made-up titles with everything that a separated file could spoil
    write(f"{tmp_path}/titles.txt", '0; a b \n1;"say ""x""; y"\n2;"two\nlines"\n3;\n4;b\n4;a\n999;nobody\n')
    rows = {r["vertex"]: r for r in file_jobs.community_job_from_files(
        spark, f"{tmp_path}/edges.txt", f"{tmp_path}/titles.txt", out_dir=f"{tmp_path}/out").collect()}
    assert set(rows) == {v for e in edges for v in e}
    assert {v: r["title"] for v, r in rows.items() if r["title"]} == {0: " a b ", 1: 'say "x"; y', 2: "two\nlines", 4: "a"}
    labels = [r["c_id"] for r in rows.values()]
    assert all(r["community_size"] == labels.count(r["c_id"]) for r in rows.values())
    assert rows[40]["c_id"] == 40 and rows[40]["triangles"] == 0
    model = brute.prepared(edges)
    assert all(r["triangles"] == model["t"].get(v, 0) for v, r in rows.items())
    refined, wcc, _ = brute.refine(model, brute.initial_partition(model))
    assert {v: rows[v]["c_id"] for v in refined} == refined
    log = spark.read.parquet(f"{tmp_path}/out/rounds").orderBy("round").collect()
    assert abs(max(r["wcc"] for r in log if r["accepted"]) - wcc) < 1e-12 and len([r for r in log if r["accepted"]]) > 2

    # the moves of kept rounds lead from the seeded labels to these
    spark.createDataFrame(sorted(edges), "src bigint, dst bigint").write.parquet(f"{tmp_path}/graph_edges.parquet")
    moves = cq.community_round_moves(spark, str(tmp_path)).orderBy("round").collect()
    found = brute.initial_partition(model)
    for m in moves:
        assert found[m["vertex"]] == m["old_c_id"] != m["new_c_id"]
        if m["kept"]:
            found[m["vertex"]] = m["new_c_id"]
    assert {m["kept"] for m in moves} == {True, False}
    assert found == refined
