"""Test the exchange rate payload and supplier file readers. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date

import pytest

from orderlake.schemas import SUPPLIER_COLUMNS
from orderlake.sources.csv_text import audit_headers, parse_lines
from orderlake.sources.drops import (
    CHUNK_BYTES,
    DropFolder,
    read_file_chunks,
    unpack_files,
)
from orderlake.sources.payloads import flatten_payloads, extract_rate_quotes
from tests.compare import assert_same_rows, records, collect_tuples
from tests.samples import CSV_HEADER, make_df, make_payload


def make_payloads_df(spark, *bodies):
    return make_df(
        spark,
        "fx_payloads",
        [make_payload(*id_and_body) for id_and_body in enumerate(bodies)],
    )


def make_supplier_files_df(spark, files: dict[str, str]):
    rows = [{"file_name": name, "content": content} for name, content in files.items()]
    return make_df(spark, "supplier_files", rows)


def test_invalid_quote_does_not_affect_other_quotes(spark):
    body = """{"timestamp": 86399, "base": "EUR", "note": [1], "rates": {
        "A": 1, "A": 0.5, "B": " 4 ", "C": "n/a", "D": null, "E": 0, "F": -2, "G": 1e999,
        "H": true, "I": {"x": 1}}}"""
    quotes_df = flatten_payloads(make_payloads_df(spark, body))
    rates = {
        code: tuple(rate_pair)
        for code, *rate_pair in collect_tuples(quotes_df, *quotes_df.columns[1:4])
    }
    numeric_rates = {
        "A": (0.5, 2.0),
        "B": (4.0, 0.25),
        "E": (0.0, None),
        "F": (-2.0, None),
    }
    assert rates == numeric_rates | dict.fromkeys("CDGHI", (None, None))
    assert set(collect_tuples(quotes_df, "base_currency", "rate_date")) == {
        ("EUR", date(1970, 1, 1))
    }


def test_missing_and_null_fields_use_defaults(spark):
    bodies = (
        '{"rates": {"A": 1}}',
        '{"base": null, "timestamp": null, "rates": {"A": 1}}',
        "{}",
    )
    quotes_df = flatten_payloads(make_payloads_df(spark, *bodies))
    assert (
        collect_tuples(quotes_df, "base_currency", "rate_date")
        == [("USD", date(1970, 1, 1))] * 2
    )


def test_malformed_payloads_produce_no_rows(spark):
    valid_body = '{"rates": {"A": 1}}'
    invalid_fields = (
        '"base": 5',
        '"timestamp": 1.5',
        '"timestamp": "1"',
        f'"timestamp": {10**18}',
    )
    bodies = [
        None,
        "",
        "null",
        "<html>",
        valid_body[:-1],
        valid_body + " x",
        valid_body + "}",
        f"[{valid_body}]",
    ]
    bodies += [
        f"{valid_body},{valid_body}",
        valid_body.replace('"', "'"),
        '{"rates": [1]}',
    ]
    bodies += ["{" + field + ', "rates": {"A": 1}}' for field in invalid_fields]
    assert collect_tuples(
        flatten_payloads(make_payloads_df(spark, valid_body, *bodies)), "payload_id"
    ) == [(0,)]


def test_rejects_json_envelope_injection_and_non_strict_json(spark):
    valid_body = '{"rates":{"EUR":1.1}}'
    suffixes = (
        '], "x": [1',
        '],"complete":true} <html>',
        f'], "answers": [{{}}, {valid_body}',
        ", {}]}",
    )
    bodies = [valid_body + suffix for suffix in suffixes] + [
        '{"rates":{"EUR":NaN,"GBP":1.2}}'
    ]
    assert collect_tuples(
        flatten_payloads(make_payloads_df(spark, valid_body, *bodies)), "payload_id"
    ) == [(0,)]


def test_quotes_per_dollar_can_be_inverted(spark):
    quotes_df = extract_rate_quotes(
        make_payloads_df(spark, '{"rates": {"JPY": 160}}'), invert=True
    )
    assert collect_tuples(quotes_df, "rate_to_usd", "rate_date", "fetched_at") == [
        (1 / 160, "1970-01-01", "2026-03-31T12:00:00.000000+00:00")
    ]


@pytest.mark.parametrize("piece_bytes", [CHUNK_BYTES, 7])
def test_csv_writer_output_round_trips(spark, tmp_path, piece_bytes):
    rng = random.Random(3)
    tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\", "🛒", "1"]
    files, expected = {}, []
    for file_index in range(40):
        name = f"supplier_catalog_{file_index}.csv"
        header = rng.sample([*SUPPLIER_COLUMNS, "remarks"], rng.randint(2, 8))
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(rng.randint(0, 8)):
            values = ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in header]
            writer.writerow(values)
            values_by_column = {
                key: value for key, value in zip(header, values) if value
            }
            expected.append(
                {"file": name}
                | {key: values_by_column.get(key) for key in SUPPLIER_COLUMNS}
            )
        files[name] = buffer.getvalue()
    folder = unpack_files(make_supplier_files_df(spark, files), str(tmp_path / "drops"))
    assert_same_rows(
        records(parse_lines(read_file_chunks(folder.listing(), piece_bytes))), expected
    )


def test_parses_ragged_rows_and_duplicate_header_names(spark):
    content = '\ufeffbrand,product_id,brand\n\na,1\r\n \n,\nb,2,12" pipe,surplus\r\n\r\nc,3,"x"'
    lines_df = parse_lines(make_supplier_files_df(spark, {"f": content}))
    assert collect_tuples(lines_df, "product_id", "brand") == [
        (None, None),
        (None, None),
        ("1", None),
        ("2", '12" pipe'),
        ("3", "x"),
    ]


def test_large_field_is_not_truncated(spark):
    value = 'line "one",\n' * 100_000
    content = 'brand\n"' + value.replace('"', '""') + '"\n'
    assert collect_tuples(
        parse_lines(make_supplier_files_df(spark, {"f": content})), "brand"
    ) == [(value,)]


def test_header_audit_handles_empty_files_and_special_characters_in_file_names(
    spark, tmp_path
):
    special_char_name = "supplier_catalog_é 10:30 [a+b] 100%25.csv"
    files = {
        special_char_name: CSV_HEADER.replace(",brand", ", brand") + "\n1\n2\n",
        "supplier_catalog_empty.csv": "",
        "supplier_catalog_header.csv": CSV_HEADER,
        "supplier_catalog_other.CSV": CSV_HEADER,
        "../price_list.csv": CSV_HEADER,
    }
    folder = unpack_files(
        make_supplier_files_df(spark, files), str(tmp_path / "my drops")
    )
    assert collect_tuples(audit_headers(read_file_chunks(folder.listing()))) == [
        ("supplier_catalog_empty.csv", ",".join(SUPPLIER_COLUMNS), False, 0),
        ("supplier_catalog_header.csv", "", True, 0),
        (special_char_name, "brand", False, 2),
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["my drops"]


def test_missing_or_empty_folder_produces_no_rows(spark, tmp_path):
    for path in (tmp_path, tmp_path / "missing"):
        chunks_df = read_file_chunks(DropFolder(spark, str(path)).listing())
        assert parse_lines(chunks_df).count() == audit_headers(chunks_df).count() == 0


def test_preserves_overlong_non_ascii_and_unsafe_file_names(spark, tmp_path):
    name_parts = ("/../x", "a" * 300, "ж" * 40, "ж" * 400)
    names = [f"supplier_catalog_{part}.csv" for part in name_parts]
    files = dict.fromkeys([*names, "ж" * 400], "brand\nOrn\n")
    folder = unpack_files(make_supplier_files_df(spark, files), str(tmp_path))
    lines_df = parse_lines(read_file_chunks(folder.listing()))
    assert collect_tuples(lines_df, "source_file", "brand") == [
        (name, "Orn") for name in names
    ]
    assert len(list(tmp_path.glob("*.csv"))) == len(names)


def test_large_file_is_split_into_chunks_with_repeated_header(spark, tmp_path):
    lines = [f'{n},"two\r\nlines, ""{n}"""\r\n{n},12" pipe\n' for n in range(500)]
    (tmp_path / "supplier_catalog_1.csv").write_text(
        '\ufeff"product_id",brand\n' + "".join(lines)
    )
    chunks_df = read_file_chunks(
        DropFolder(spark, str(tmp_path)).listing(), piece_bytes=1_000
    )
    sizes = [len(content) for (content,) in collect_tuples(chunks_df, "content")]
    assert len(sizes) > 15 and max(sizes) < 1_100
    assert collect_tuples(
        audit_headers(chunks_df, ["brand"]), "is_complete", "data_rows"
    ) == [(True, 1_000)]
    assert ("499", 'two\r\nlines, "499"') in collect_tuples(
        parse_lines(chunks_df), "product_id", "brand"
    )


def test_only_selected_files_are_opened(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"supplier_catalog_{name} +%41.csv").write_text(name)
    listing_df = DropFolder(spark, str(tmp_path)).listing()
    (tmp_path / "supplier_catalog_a +%41.csv").unlink()
    selected_df = listing_df.filter("file_name = 'supplier_catalog_b +%41.csv'")
    assert collect_tuples(read_file_chunks(selected_df), "content") == [("b",)]
