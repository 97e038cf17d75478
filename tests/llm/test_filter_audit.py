"""Filter interactions: every order applied by hand to made-up rows."""

import re
from collections import defaultdict
from itertools import permutations

from tillflow.llm.filter_audit import audit_filters, measure_texts, text_filters


def failures(text: str, repeated: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
             re.search(r"[#$%&*|]", text), repeated]
    return "".join(name for name, failed in zip("ABCDE", fails) if failed)


def test_every_order_against_applying_the_filters(spark):
    # Made-up texts that fail most combinations of the filters.
    varied = " ".join(f"word{i}" for i in range(60))
    texts = [varied, varied + " | x", "same " * 80, "LOUD " + varied.upper(), "short", "", None, " \x0b\x1cA B", varied, "short", "#" + "x y " * 40, varied.title()]
    rows = [(i if i else None, ["web", None, ""][i % 3] if i % 4 else "books", texts[i * 7 % len(texts)], i) for i in range(60)]
    rows.append(rows[5])
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n long").selectExpr("*", "1 row", "2 part", "3 fails").repartition(5)
    measured = measure_texts(docs)
    good = measured.where("doc_id % 2 = 0").select("row")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit_filters(measured, text_filters(measured), {"good": good}).collect()}

    known = [(i, source or "", failures(text or "", i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, _, t, _ in rows)))
             for i, source, text, _ in rows]
    assert len({fails for _, _, fails in known}) > 6
    wanted, shapley = {}, defaultdict(int)
    for part in {p for _, p, _ in known}:
        for order in map("".join, permutations("ABCDE")):
            left = [k for k in known if k[1] == part]
            for step, name in enumerate(order, 1):
                out = [k for k in left if name in k[2]]
                left = [k for k in left if name not in k[2]]
                all_failing = [k for k in known if k[1] == part and name in k[2]]
                shapley[part, name] += len(out)
                wanted[part, order, step] = [len(left), len(out), len(all_failing) - len(out), sum(k[2] == name for k in all_failing),
                                             sum(k[0] is not None and k[0] % 2 == 0 for k in out)]
    assert found == {(p, o, s): (*w, shapley[p, o[s - 1]]) for (p, o, s), w in wanted.items()}


def test_no_documents_and_no_failures(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    measured = measure_texts(docs)
    assert audit_filters(measured, text_filters(measured), {}).count() == 0
    rows = spark.createDataFrame([(1, "a")], "row long, part string")
    nothing = rows.select("row").limit(0)
    assert [tuple(r) for r in audit_filters(rows, {"A": nothing, "B": nothing}, {}).orderBy("filter_order", "step").collect()] == [
        ("a", order, step, 1, 0, 0, 0, 0) for order in ("AB", "BA") for step in (1, 2)]
