"""Tests for the Ion decoder. All input lines, including the corrupted ones, are synthetic."""

import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from exportlake.functions import ion
from exportlake.operators import envelopes
from exportlake.sizing import create_control_df
from exportlake.sources import ion_reader, ion_writer
from exportlake.sources.export_root import ExportRoot
from exportlake.staging import new_work_dir
from exportlake.tables import CUSTOMER_ORDER, ITEM
from tests import plain_ion
from tests.support import assert_same_rows

VALID_CASES = [
    ('$ion_1_0 {Item:{itemId:"a",name:"plain",price:12.5}}', "plain", "12.50"),
    (
        r'{Item:{price:103.,name:"x price:6d2, a::b 5. \"q\" $ion_1_0"}}',
        'x price:6d2, a::b 5. "q" $ion_1_0',
        "103",
    ),
    ('{Item:{a1d2:1d1,tags:set::["u"],price:2d2}}', None, "200"),
    ("{Item:{price:1999d-2,name:null.string}}", None, "19.99"),
    ("{Item:{price:1.005}}", None, "1.01"),
    ("{Item:{price:-1.005}}", None, "-1.01"),
    ("{Item:{price:1.00499999999999999999999999999999999999999999}}", None, "1.00"),
    ("{Item:{price:99999999.994}}", None, "99999999.99"),
    ("{Item:{price:1250000000000d-11}}", None, "12.50"),
    ("{Item:{price:5d-999999999}}", None, "0"),
    ("{Item:{price:0d99}}", None, "0"),
    ("{Item:{price:1_000.2_5}}", None, "1000.25"),
    ("{Item:{price:-0x1F}}", None, "-31"),
    ("{Item:{price:euro::1.5E1}}", None, "15"),
    (
        r'{Item:{name:"caf\xe9 \u20ac \U0001F600 \ud83d\ude00 \U0000feff"}}',
        "café € 😀 😀 \ufeff",
        None,
    ),
    (r'{Item:{name:"c:\\x41\\new\n\t\0\/"}}', "c:\\x41\\new\n\t\0/", None),
    ('{Item:{name:""}}', "", None),
    ('{Item:{name:"{\\"a\\":1}"}}', '{"a":1}', None),
    ("{'Item':{'name':\"quoted\",'pr\\x69ce':7}}", "quoted", "7"),
    (
        ' $ion_1_0  { Item : { name : "spaced" , /* note */ price : 7 , } } // end',
        "spaced",
        "7",
    ),
    ('{Item:{name:"first",price:1,name:"last",price:null}}', "last", None),
    ('{Item:{name:5,name:"last"}}', "last", None),
    ('{Item:{name:"first",price:1},Item:{price:2}}', None, "2"),
    ("{Item:7,other:[],Item:{price:2}}", None, "2"),
    (
        '{Item:{promo:{name:"inner",price:5.},Name:"other case",thumb:{{ab//+=}}}}',
        None,
        None,
    ),
    (
        "{Item:{deep:"
        + "[{a:" * 40
        + "1"
        + "}]" * 40
        + ",at:2025-01-01T,kind:'sym',price:3}}",
        None,
        "3",
    ),
    (
        "{Item:{history:[1.,{at:2d3,price:9.}],'sizes':{eu:'set'::[38,39]},'price':4.}}",
        None,
        "4",
    ),
    ("{Item:{}}", None, None),
    ('{Item:{name:"' + 'long \\"' * 50_000 + '"}}', 'long "' * 50_000, None),
]

INVALID_CASES = {
    "syntax": [
        "upload interrupted",
        "$ion_1_0",
        '$ion_1_0 {Item:{itemId:"a"}',
        '{Item:{itemId:"a',
        "{Item:{}} trailing",
        "{Item:{}}{Item:{}}",
        "{Item:{}},",
        '{Item:{}},"?"]',
        "{Item:{}}]",
        "[{Item:{}}]",
        '"{Item:{}}"',
        "{Item:{,}}",
        "{Item:{a:1 b:2}}",
        "{Item:{a:[1}}}",
        "{Item:{price:007}}",
        "{Item:{price:1.2.3}}",
        r'{Item:{name:"\q"}}',
        r'{Item:{name:"\ud83d"}}',
        "null.struct",
    ],
    "envelope": [
        "{}",
        '{Other:{id:"x"}}',
        "{item:{}}",
        "{Item:null.struct}",
        '{Item:"{}"}',
        "{Item:[{}]}",
    ],
    "type": [
        '{Item:{price:"12.50"}}',
        "{Item:{price:true}}",
        "{Item:{price:nan}}",
        "{Item:{price:123456789.12}}",
        "{Item:{price:99999999.995}}",
        "{Item:{price:1d999999999999}}",
        "{Item:{name:5}}",
        "{Item:{name:symbol}}",
        '{Item:{name:["a"]}}',
        "{Item:{name:{}}}",
        '{Item:{name:"fine",name:{{aGk=}}}}',
    ],
}

RECORDS = [
    '$ion_1_0 {Record:{Metadata:{WriteTimestampMicros:1736140403588124.},Keys:{PK:"a",SK:"b"},'
    'OldImage:{PK:"a",SK:"b",price:"x"},NewImage:{PK:"a",SK:"b",quantity:2d1,tags:set::[1,2]}}}',
    '{Record:{NewImage:{PK:"a",name:"n"},NewImage:{SK:"b"},OldImage:null,Keys:null.struct}}',
    '{"Record":{"Keys":{"PK":"a"},"NewImage":{},"Metadata":{"WriteTimestampMicros":2.5}}}',
]


def decoded(spark, lines, schema):
    df = create_control_df(
        spark, enumerate(lines), "line_no int, line string"
    ).repartition(4)
    rows = ion_reader.decode(df, schema).orderBy("line_no").toArrow().to_pylist()
    return [
        (row["reason"], None if row["reason"] else row[next(iter(schema))])
        for row in rows
    ]


def generate_corrupted_lines(lines, count):
    rng = random.Random(7)
    tokens = [*"{}[]:,\"'\\ .-d1x", "::", "null", "name:", "price:", "{{", "}}", ""]
    for _ in range(count):
        line = rng.choice(lines)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(line))
            line = line[:pos] + rng.choice(tokens) + line[pos + rng.randint(0, 2) :]
        yield line


def test_decodes_valid_lines(spark):
    results = decoded(spark, [line for line, _, _ in VALID_CASES], ITEM.snapshot_shape)
    for (line, name, price), (reason, item) in zip(VALID_CASES, results, strict=True):
        assert reason is None, line
        assert (item["name"], item["price"]) == (name, price and Decimal(price)), line[
            :200
        ]


@pytest.mark.parametrize("reason", INVALID_CASES)
def test_rejects_invalid_lines_with_reason(spark, reason):
    lines = INVALID_CASES[reason]
    actual_reasons = [error for error, _ in decoded(spark, lines, ITEM.snapshot_shape)]
    assert dict(zip(lines, actual_reasons, strict=True)) == dict.fromkeys(lines, reason)


def test_skips_blank_lines(spark):
    assert decoded(spark, ["", " \t "], ITEM.snapshot_shape) == []


@pytest.mark.parametrize(
    "shape, seeds",
    [
        (ITEM.snapshot_shape, [line for line, _, _ in VALID_CASES[:-1]]),
        (CUSTOMER_ORDER.change_shape, RECORDS),
    ],
    ids=["snapshot", "change"],
)
def test_decoder_matches_reference_parser_on_corrupted_lines(spark, shape, seeds):
    lines = seeds + list(generate_corrupted_lines(seeds, 20_000))
    results = decoded(spark, lines, shape)
    mismatches = [
        (line, actual)
        for line, actual in zip(lines, results, strict=True)
        if actual != plain_ion.decode(line, shape)
    ]
    assert mismatches[:5] == []
    assert {reason for reason, _ in results} == {None, "syntax", "envelope", "type"}


def test_struct_members_match_reference_parser(spark):
    seeds = (
        [line for line, _, _ in VALID_CASES[:-1]]
        + INVALID_CASES["type"]
        + INVALID_CASES["envelope"]
    )
    lines = set(seeds + list(generate_corrupted_lines(seeds, 10_000)))
    df = create_control_df(spark, zip(lines), "line string").repartition(4)
    members_df = df.selectExpr("line", f"inline({ion.members('line', 'Item')})")
    expected = []
    for line in lines:
        ion_type, members = (plain_ion.parse(line) or {}).get("Item", ("null", None))
        if ion_type == "struct":
            expected += [(line, name, value[0]) for name, value in members.items()]
    assert_same_rows(
        members_df.selectExpr("line", "key", ion.infer_ion_type("value")), expected
    )


TEXTS = st.none() | st.text() | st.text("\\\"'\r\n\0{}:,xuU0d\u2028\x85😀")
PRICES = st.none() | st.decimals("-99999999.99", "99999999.99", places=2)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(st.tuples(st.text(), TEXTS, TEXTS, PRICES), min_size=25, max_size=50)
)
def test_export_round_trip_preserves_values(spark, rows):
    root = ExportRoot(spark, new_work_dir(spark, "exports"))
    items_df = create_control_df(
        spark, rows, "item_id string, category string, name string, price decimal(10,2)"
    )
    ion_writer.write_snapshot(
        root, ITEM, ion_writer.encode_item_lines(items_df, ITEM), "e1", {}
    )
    records_df = ion_reader.get_valid_records(
        ion_reader.decode(
            ion_reader.read_snapshot_lines(root, ITEM), ITEM.snapshot_shape
        )
    )
    assert_same_rows(envelopes.unwrap_items(records_df, ITEM), rows)


def test_extract_struct_text_preserves_source_text(spark):
    image = """{itemId:"a",'odd name':set::[1.50,{NewImage:{}}],note:"}},NewImage:{",b:{{aGk=}},at:2025-01-01T}"""
    lines = [
        f"$ion_1_0 {{Record:{{Keys:{{NewImage:{{a:1}}}},NewImage:{image},OldImage:{{b:[2]}}}}}}",
        f"{{Record:{{NewImage:{{first:1}},'New\\x49mage':{image}}},Other:{{NewImage:{{c:3}}}}}}",
        f'{{Record:{{NewImage:{{}}}}, /* again */ Record : {{ "NewImage" : note::{image}}} }} // end',
    ]
    extracted_df = create_control_df(spark, zip(lines), "line string").selectExpr(
        ion.extract_struct_text("line", "Record", "NewImage")
    )
    assert [text.removeprefix("note::") for (text,) in extracted_df.collect()] == [
        image
    ] * 3
