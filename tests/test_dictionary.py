import csv
import io
import random

import pytest

from almanac.operators import spelling
from almanac.prices import dictionary, queries
from almanac.session import session_settings
from almanac.sources import csv_records
from tests.brute_force import edit_distance, read_rows
from tests.samples import collect_sorted


def test_parses_csv_edge_cases_and_flags_invalid_records(frame):
    # Synthetic data covering the edge cases found in a manually maintained CSV file.
    lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}\r\nid,name_th,app_name_th\r\n",
        'M1,"a, ""b""\r\nc",back\\\r\n\r\n\n',
        'M2, padded ,""\n',
        'M3,5" nail,"x"y\n',
        ",no id\n",
        "M5" + "," * 11 + "\n",
        "M" * 51 + "\n",
        'M7,"' + 'long ""' * 20000 + '"\n',
        'M8,"never closed\nM9,x',
    ]
    records_df = dictionary.parse_dictionary_records(
        frame("source_files", [(1, "mapping", "m.csv", "".join(lines))])
    )
    assert collect_sorted(
        records_df.where("problem IS NULL"), "id", "name_th", "app_name_th", "unit_en"
    ) == [
        ("M1", 'a, "b"\r\nc', "back\\", None),
        ("M2", " padded ", None, None),
        ("M3", '5" nail', "xy", None),
        ("M8", "never closed\nM9,x", None, None),
    ]
    assert collect_sorted(
        records_df.dropna(subset="problem"), "record_no", "problem"
    ) == [
        (4, "missing_id"),
        (5, "too_many_cells"),
        (6, "id_too_long"),
        (7, "name_th_too_long"),
    ]


def test_multiline_csv_is_split_across_partitions(spark, frame, tmp_path, monkeypatch):
    rng, buffer = random.Random(3), io.StringIO()
    cells = ["ข้าว", 'a,"b"\r\n\nM0,c', "line\n" * 40, "x" * 300]
    rows = [[f"M{n}", *rng.choices(cells, k=2)] for n in range(600)]
    csv.writer(buffer).writerows(rows)
    (csv_path := tmp_path / "large.csv").write_bytes(
        buffer.getvalue().encode("utf-8-sig")
    )
    expected = [(n, *row, cells[-1] in row) for n, row in enumerate(rows)][1:]
    columns = ("record_no", "id", "name_th", "app_name_th", "problem IS NOT NULL")

    captured_blocks = []
    original_mended = csv_records._mended
    monkeypatch.setattr(
        csv_records,
        "_mended",
        lambda blocks: captured_blocks.append(blocks) or original_mended(blocks),
    )
    monkeypatch.setattr(csv_records, "BLOCK_CHARACTERS", 5000)
    landed_df = frame("source_files", [(1, "mapping", "large.csv", buffer.getvalue())])
    assert (
        collect_sorted(dictionary.parse_dictionary_records(landed_df), *columns)
        == expected
    )
    assert (
        dictionary.parse_dictionary_records(landed_df)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert (
            collect_sorted(
                dictionary.read_dictionary_records(spark, str(csv_path)), *columns
            )
            == expected
        )
        assert captured_blocks[-1].select("block.start").distinct().count() > 4


def test_lookup_keeps_highest_id_even_if_translation_is_null(frame):
    entries_df = frame(
        "mapping_list",
        [
            ("M1", "a", None, "one"),
            ("M2", "a"),
            ("M3", None, None, "blank"),
            ("M4", "b", None, "bee"),
        ],
    )
    names_df = frame("name string", [("a",), ("b",), ("b ",), (None,)])
    assert collect_sorted(
        dictionary.translate(
            names_df,
            dictionary.build_translation_lookup(entries_df, "name"),
            "name",
            "en",
        )
    ) == [(None, "blank"), ("a", None), ("b", "bee"), ("b ", None)]


def test_unit_fallback_can_be_disabled(frame):
    prices_df = frame(
        "unit_name string, currency_code string, unit_name_en string",
        [("กก", "THB", "kg"), ("ตัน", None, "t")],
    )
    empty_lookup = dictionary.build_translation_lookup(
        frame("mapping_list", []), "unit"
    )
    assert collect_sorted(
        dictionary.translate_units(prices_df, empty_lookup), "unit"
    ) == [(None,), ("THB/kg",)]
    assert collect_sorted(
        dictionary.translate_units(prices_df, empty_lookup, False), "unit"
    ) == [(None,), (None,)]


@pytest.mark.parametrize(
    "variant_cost", [0, spelling.VARIANT_COST], ids=["by variants", "the cheaper way"]
)
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(
    frame, monkeypatch, variant_cost
):
    monkeypatch.setattr(spelling, "VARIANT_COST", variant_cost)
    monkeypatch.setattr(spelling, "COMPARISONS_PER_LANE", 20)
    rng = random.Random(7)
    alphabet = "abก\N{EAR OF RICE}"

    def add_typos(word):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randrange(2) :]
            )
        return word

    known_words = {
        "".join(rng.choices(alphabet, k=size)) for size in [*range(12)] * 5 + [40]
    }
    query_words = {add_typos(word) for word in sorted(known_words) * 3}
    distances = ((a, b, edit_distance(a, b)) for a in query_words for b in known_words)
    matches_df = spelling.find_fuzzy_matches(
        frame("t string", zip(query_words)), frame("t string", zip(known_words))
    )
    assert collect_sorted(matches_df) == sorted(
        pair for pair in distances if pair[2] <= 2
    )


def test_suggestions_match_brute_force(spark, data_dir):
    entries = sorted(
        read_rows(data_dir, "mapping_list"), key=lambda entry: entry["id"], reverse=True
    )
    candidates = [
        (entry["id"], entry["name_th"], entry["name_en"]) for entry in entries
    ]
    names = {row["product_name"] for row in read_rows(data_dir, "daily_product_prices")}
    expected = []
    for name in sorted(names - {None, *(entry["name_th"] for entry in entries)}):
        scored = [
            (*entry, edit_distance(name, entry[1]))
            for entry in candidates
            if None not in entry
        ]
        best_match = min(scored, key=lambda entry: entry[3])
        expected.append((name, *(best_match if best_match[3] <= 2 else [None] * 4)))
    assert any(row[1] for row in expected)
    assert collect_sorted(queries.translation_suggestions(spark, data_dir)) == expected


def test_suggests_closest_translated_entry_with_highest_id_tiebreak(frame):
    names_by_id = {"M1": "rice", "M2": "rick", "M3": "ricers", "M5": None}
    entries = [
        (mapping_id, name, None, "en") for mapping_id, name in names_by_id.items()
    ] + [("M4", "rich")]
    prices_df = frame(
        "product_name string",
        [("ric",), ("ric",), ("rich",), (None,), ("",), ("RICE",)],
    )
    suggestions_df = dictionary.suggest_entries(
        prices_df, frame("mapping_list", entries)
    )
    assert collect_sorted(suggestions_df, "product_name", "mapping_id", "distance") == [
        ("", None, None),
        ("RICE", None, None),
        ("ric", "M2", 1),
    ]
