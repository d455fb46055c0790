"""Benchmark items in documents: copies, new parameters, and texts that only look alike."""

from tablemigrate.llm.decontamination import find_leaks, without_leaks

ITEM = "a train leaves Boston with 30 people and after 5 hours another 12 people get off the train"


def test_copies_and_new_parameters_are_found(spark):
    docs = spark.createDataFrame(
        [
            (1, f"some words before it. {ITEM} and more after"),
            (2, ITEM.replace("30", "44").replace("Boston", "Dallas")),
            (3, "a train leaves the station every morning and people get off somewhere else entirely"),
            (4, None),
            (5, ""),
            (None, ITEM),
            (6, "tiny item here"),
            (7, "a text with tiny item here inside"),
        ],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(10, ITEM), (11, None), (12, "tiny item here")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 10), (2, 10), (6, 12), (7, 12)}
    assert found[1, 10].changed == 0 and found[2, 10].changed == 2


def test_series_and_several_versions_are_found(spark):
    series = "What comes next: 2, 4, 8, 16, 32, 64, 128?"
    names = "They invited Anna, Bruno, Carla, David, Emil, Frieda and Gustav to the party"
    variant = ITEM.replace("30", "44").replace("12", "9").replace("after 5", "after 7")
    numbers = " ".join(map(str, range(200, 400)))
    docs = spark.createDataFrame(
        [
            (1, f"Question one. {series} Think about it."),
            (2, f"We know that. {names} last week."),
            (3, f"{variant}. {ITEM}. {variant.replace('44', '51')}."),
            (4, f"{ITEM.replace('5 hours', '5 long hours')} and then {variant}"),
            (5, f"a table of numbers {numbers}"),
            (6, series.replace("2, 4, 8, 16, 32, 64, 128", "3, 6, 12, 24, 48, 96, 192")),
        ],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(10, ITEM), (11, series), (12, names)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 11), (2, 12), (3, 10), (4, 10), (6, 11)}
    assert all(found[k].changed == 0 and found[k].coverage == 1 for k in [(1, 11), (2, 12), (3, 10)])


def test_short_items_and_long_parts_are_found(spark):
    passage = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(250)]
    docs = spark.createDataFrame(
        [
            (1, "before it " + " ".join(passage[70:170]) + " after it"),
            (2, "before it " + " ".join(passage[70:100]) + " after it"),
            (3, "they asked about Blue whales in class"),
            (4, "they asked about whales in blue water"),
        ],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(10, " ".join(passage)), (11, "Blue whales")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 10), (3, 11)}
    assert (found[1, 10].first_word, found[1, 10].last_word) == (2, 101)
    assert (found[3, 11].first_word, found[3, 11].last_word) == (3, 4)


def test_new_names_and_numbers_are_found_wherever_they_stand(spark):
    names = "Anna has 5 apples. Ben has 3 apples. How many apples do Anna and Ben have?"
    prices = "the shop sold 1,200 lamps for 2.50 dollars each so the owner made a profit"
    docs = spark.createDataFrame(
        [
            (1, names.replace("Anna", "Carl").replace("Ben", "Dora").replace("5", "7").replace("3", "2")),
            (2, prices.replace("1,200", "13,500,000").replace("2.50", "8")),
            (3, prices.replace("1,200", "90").replace("2.50", "13.75")),
            (4, "He said: " + names.lower()),
            (5, "Nobody has apples. Many shops sold lamps. The owner has none."),
        ],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(10, names), (11, prices), (12, "The rain in Spain stays mainly in the plain")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 10): 4, (2, 11): 2, (3, 11): 2, (4, 10): 0}
    quoted = spark.createDataFrame([(1, "they say the rain in Spain stays mainly in the plain")], "doc_id long, text string")
    assert find_leaks(quoted, benchmark).count() == 1


def test_leaks_are_dropped_row_by_row(spark):
    rows = [(None, ITEM, "a"), (None, "a clean text", "b"), (1, ITEM, "c"), (1, "another clean text", "d"), (2, None, "e"), (2, "", "f"), (3, ITEM, "g"), (3, ITEM, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(10, ITEM), (10, ITEM), (None, "a clean text")], "item_id long, text string")
    assert {r.item_id for r in without_leaks(docs, benchmark).collect()} == set("bdef")
    assert without_leaks(docs, benchmark.where("false")).count() == 8 and without_leaks(docs.where("false"), benchmark).count() == 0
    assert find_leaks(docs.where("false"), benchmark).count() == 0
