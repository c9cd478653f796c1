from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gleanery.errors import DefinitionError
from gleanery.functions import datestamps, protocol, sets, sql, text
from gleanery.functions.xml import check_document, select_paths
from tests.support import pages, plain
from tests.support.awkward import DATESTAMP_TEXTS
from tests.support.compare import collect_rows
from tests.support.frames import evaluate_column, create_df


def test_datestamp_parsing_matches_in_spark_and_python(spark):
    inputs = [
        *DATESTAMP_TEXTS,
        "2024-01-01T23:59:60Z",
        "2024-01-01+01:00",
        "1582-10-10",
        "2024",
    ]
    expected = [plain.datestamp(value) for value in inputs]
    assert (
        evaluate_column(spark, "string", inputs, datestamps.parse_datestamp) == expected
    )
    assert [datestamps.parse_datestamp_value(value) for value in inputs] == expected


def test_formatting_preserves_time_in_session_timezone_dst_gap(spark):
    timestamps = [datetime(2024, 3, 31, 2, 30, 59, 999999)]
    formatted = evaluate_column(
        spark, "timestamp_ntz", timestamps, datestamps.protocol_form
    )
    assert (
        formatted
        == [datestamps.format_datestamp_value(timestamps[0])]
        == ["2024-03-31T02:30:59Z"]
    )


def test_until_extends_to_end_of_day_only_when_time_is_omitted(spark):
    inputs = ["2024-02-29", "2024-02-29T00:00:00Z"]
    expected = [datetime(2024, 2, 29, 23, 59, 59, 999999), datetime(2024, 2, 29)]
    assert evaluate_column(spark, "string", inputs, datestamps.parse_until) == expected
    assert [datestamps.parse_until_value(value) for value in inputs] == expected


def test_converts_arguments_to_naive_utc_datetimes():
    tz_aware = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert {
        datestamps.to_utc_datetime(v)
        for v in (tz_aware, date(2024, 1, 1), "2024-01-01")
    } == {datetime(2024, 1, 1)}
    with pytest.raises(DefinitionError):
        datestamps.to_utc_datetime("01.01.2024")


def test_request_encoding_matches_in_spark_and_python(spark):
    tokens = ["".join(map(chr, range(1, 300))), "%7E+%20", "𝔵 ~*"]
    encoded = evaluate_column(
        spark,
        "string",
        tokens,
        lambda t: protocol.build_resumption_request(F.lit("V"), t),
    )
    assert encoded == [
        protocol.request_text("V", {"resumptionToken": token}) for token in tokens
    ]
    assert encoded[2] == "verb=V&resumptionToken=%F0%9D%94%B5%20~%2A"


@pytest.mark.parametrize(
    ("predicate", "matching"),
    [
        (sets.contained_in, [[], ["a"], ["b", "a", "a"]]),
        (sets.contains_all, [["b", "a", "a"], ["a", None, "b"]]),
        (sets.overlaps, [["a"], ["b", "a", "a"], ["a", None, "b"], ["a", "c"]]),
    ],
)
def test_set_predicates(spark, predicate, matching):
    inputs = [
        None,
        [],
        [None],
        ["a"],
        ["b", "a", "a"],
        ["a", None, "b"],
        ["a", "c"],
        ["A", "a:x"],
    ]
    results = evaluate_column(
        spark, "array<string>", inputs, lambda c: predicate(c, sets.set_list("ab"))
    )
    assert [
        set_specs for set_specs, result in zip(inputs, results) if result
    ] == matching


def test_set_ancestors_are_colon_delimited_prefixes(spark):
    inputs = [["ä:b:c", "ä:b", None], [":x::"], [""], [], None]
    assert evaluate_column(spark, "array<string>", inputs, sets.with_ancestors) == [
        ["ä", "ä:b", "ä:b:c"],
        ["", ":x", ":x:", ":x::"],
        [""],
        [],
        None,
    ]


def test_search_is_literal_and_case_insensitive_for_ascii_only(spark):
    inputs = [["a K.\\E"], ["kx\\e"], ["\N{KELVIN SIGN}.\\e"], []]
    results = evaluate_column(
        spark,
        "array<string>",
        inputs,
        lambda c: text.any_contains_ignore_case(c, "k.\\e"),
    )
    assert results == [True, False, False, False]


def test_prevents_xxe_and_unbounded_entity_expansion(spark, tmp_path):
    # Both documents are synthetic. Resolving the external entity would make the first malformed.
    (tmp_path / "entity").write_text("<unclosed>")
    xxe_payload = (
        f'<!DOCTYPE a [<!ENTITY e SYSTEM "file://{tmp_path}/entity">]><a>&e;</a>'
    )
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(10)
    )
    xml_bomb = f'<!DOCTYPE a [<!ENTITY e0 "x">{nested_entities}]><a>&e10;</a>'
    checks = evaluate_column(spark, "string", [xxe_payload, xml_bomb], check_document)
    assert [check["is_document"] for check in checks] == [True, False]


def test_xpath_selects_text_attributes_and_elements(spark):
    payload = pages.dc('<dc:title xml:lang="de">Eins</dc:title>tail', title="Two")
    paths = {
        "german": "/*/t:title[@xml:lang='de']/text()",
        "second": "//t:title[2]/text()",
        "languages": "//t:title/@xml:lang",
        "elements": "//t:title",
        "no_namespace": "//title/text()",
    }
    result, malformed_result = evaluate_column(
        spark,
        "string",
        [payload, payload[:-1]],
        lambda c: select_paths(c, paths, {"t": pages.DC_NAMESPACE}),
    )
    elements = [
        plain.text(plain.parse_xml_root(element)) for element in result.pop("elements")
    ]
    assert elements == ["Eins", "Two"]
    assert result == {
        "german": ["Eins"],
        "second": ["Two"],
        "languages": ["de"],
        "no_namespace": [],
    }
    assert malformed_result is None


def test_xpath_returns_descendant_text_and_nested_matches_in_document_order(spark):
    payload = "<r>x<a><a><b>1</b></a><b>2</b></a><!--no--><g><h>deep</h>y</g></r>"
    paths = {"all": "/r//text()", "below": "//g//text()", "nested": "//a/b/text()"}
    (result,) = evaluate_column(
        spark, "string", [payload], lambda content: select_paths(content, paths)
    )
    assert list(result.values()) == [
        ["x", "1", "2", "deep", "y"],
        ["deep", "y"],
        ["1", "2"],
    ]


def test_allows_undeclared_entity_only_if_it_could_be_declared_externally(spark):
    prologs = {
        "": False,
        "<!DOCTYPE r>": False,
        '<!DOCTYPE r [<!ENTITY other "x">]>': False,
        '<!DOCTYPE r SYSTEM "x.dtd">': True,
        '<!DOCTYPE r [<!ENTITY % p SYSTEM "x.ent">%p;]>': True,
        '<!DOCTYPE r [<!ENTITY % p "">%p;]>': True,
        '<?xml version="1.0" standalone="yes"?><!DOCTYPE r SYSTEM "x.dtd">': False,
    }
    checks = evaluate_column(
        spark, "string", [f"{p}<r>&nope;</r>" for p in prologs], check_document
    )
    assert [check["is_document"] for check in checks] == list(prologs.values())


@pytest.mark.parametrize(
    "path",
    """title //x:title //title/@x:lang //title[ //text() //a|//b //a/.. //a//@b //*[1] //a[@b][1]
    //a/node() //a/following::b //a[count(b)=1] //a/@* /a/text()/b""".split(),
)
def test_rejects_unsupported_xpath_before_job_starts(spark, path):
    with pytest.raises(DefinitionError):
        select_paths(F.col("content"), {"matches": path})


def test_xml_and_set_functions_in_sql(spark):
    sql.register_functions(spark)
    rows = [
        (1, ["a"], pages.dc(title=["One", "Two"])),
        (2, ["a", "b"], "<cut"),
        (3, ["a", None], None),
        (4, None, pages.dc()),
    ]
    create_df(
        spark, "id int, sets array<string>, xml string", rows
    ).createOrReplaceTempView("items")

    def run_query(statement):
        return collect_rows(spark.sql(statement))

    titles_expr = f"xml_path(xml, '//t:title/text()', map('t', '{pages.DC_NAMESPACE}'))"
    assert run_query(f"SELECT {titles_expr} FROM items") == [
        (["One", "Two"],),
        (None,),
        (None,),
        ([],),
    ]
    assert run_query("SELECT xml_path('<a b=\"c\"/>', '/a/@b', map())") == [(["c"],)]
    assert run_query("SELECT count(*) FILTER (WHERE is_document(xml)) FROM items") == [
        (2,)
    ]
    assert run_query(
        "SELECT id FROM items WHERE sets_contain(sets, array('b', 'a'))"
    ) == [(2,)]
    correlated_query = """
        SELECT name, (SELECT count(*) FROM items WHERE sets_within(sets, array(wanted.name)))
        FROM VALUES ('a'), ('a'), ('c') wanted(name)
    """
    assert sorted(run_query(correlated_query)) == [("a", 1), ("a", 1), ("c", 0)]
