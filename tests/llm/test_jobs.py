"""The steps from raw documents to training text judge every row by its own text."""

from fieldflow.llm.jobs import keep_good_documents, keep_one_copy, replace_personal_data


def test_one_row_stays_whatever_the_ids(spark):
    one, other = " ".join(f"pump{k}" for k in range(40)), " ".join(f"valve{k}" for k in range(40))
    rows = [(7, one, "a"), (7, one, "b"), (None, one, "c"), (3, one, "d"), (None, other, "e"), (None, other, "f"), (9, None, "g"), (9, "", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(3, one), (0, other), (9, ""), (9, "")])


def test_steps_on_repeated_and_null_ids_and_clashing_columns(spark):
    # Made-up texts with a made-up phone number; the columns are named like those the steps add.
    good = [" ".join(f"{name}{k}" for k in range(60)) for name in ("pump", "valve", "gauge")]
    call = good[2] + " call 555-123-4567"
    rows = [(1, good[0], 7, "r1", "b1"), (1, "too short", 9, "r2", "b2"), (None, "too short, too", 14, "r3", "b3"), (None, good[1], 0, "r4", "b4"),
            (2, good[0], 7, "r5", "b5"), (3, call, len(call), "r6", "b6"), (4, None, None, "r7", "b7")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, row string, before string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (None, 0, 0)], "doc_id long, quality int, toxic int")
    kept = keep_good_documents(docs, labels)
    assert kept.schema == docs.schema and sorted(r["row"] for r in kept.collect()) == ["r1", "r4", "r5", "r6"]
    single = keep_one_copy(kept)
    assert single.schema == docs.schema and sorted(r["row"] for r in single.collect()) == ["r1", "r4", "r6"]
    after = {r["row"]: r for r in replace_personal_data(single, "k").collect()}
    assert [after[k][name] for k in ("r1", "r4") for name in docs.columns] == [v for r in (rows[0], rows[3]) for v in r]
    changed = after["r6"]
    assert changed["text"] != call and changed["text"].startswith(good[2]) and (changed["n_chars"], changed["before"]) == (len(call), "b6")
