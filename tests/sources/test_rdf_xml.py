"""Tests for RDF/XML round trips and compatibility with an independent XML parser."""

from pathlib import Path
from xml.etree import ElementTree

import pytest

from martwright.operators.triples import RDF_TYPE, Predicate, Vocabulary
from martwright.session import settings
from martwright.sources.frames import create_small_df
from martwright.sources.rdf_xml import (
    NAMESPACES,
    to_xml_elements,
    read_rdf_xml,
    write_elements,
)
from tests.support import assert_same_rows, rows

VOCABULARY = Vocabulary(
    "urn:example:pets",
    classes=("Кот", "Человек"),
    links=(Predicate("кормит", "Человек", "Кот"),),
    attributes=(Predicate("имя", None, "string"), Predicate("возраст", "Кот", "int")),
)
SCHEMA = "subject string, predicate string, object string, datatype string"
ABOUT, RESOURCE = (f"{{{NAMESPACES['rdf']}}}{name}" for name in ("about", "resource"))
NAMES = [
    "a & <b>",
    "'\"",
    " a ",
    " ",
    "a\r\n\tb",
    "]]>",
    "</owl:NamedIndividual>",
    "#a",
    "😀",
]
TRIPLES = [
    triple
    for name in NAMES
    for triple in [
        (name, RDF_TYPE, "Кот", None),
        (name, "имя", name, "string"),
        (name, "возраст", "3", "int"),
        ("хозяин", "кормит", name, None),
    ]
]


def export_and_read_back(spark, triples, folder):
    write_elements(
        to_xml_elements(create_small_df(spark, triples, SCHEMA), VOCABULARY),
        folder,
        VOCABULARY,
    )
    return read_rdf_xml(spark, folder, VOCABULARY)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rdf") / "export")
    # Use far more partitions than subjects so that most partitions are empty.
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with settings(spark, shuffle_conf):
        export_and_read_back(spark, TRIPLES, path)
    return path


def test_triples_round_trip(spark, folder):
    assert_same_rows(read_rdf_xml(spark, folder, VOCABULARY).collect(), TRIPLES)


def test_files_are_well_formed_and_each_subject_appears_once(folder):
    roots = [ElementTree.parse(path).getroot() for path in Path(folder).rglob("*.xml")]
    assert {root.tag for root in roots} == {f"{{{NAMESPACES['rdf']}}}RDF"}
    subjects = [
        e.get(ABOUT)
        for r in roots
        for e in r.findall("owl:NamedIndividual", NAMESPACES)
    ]
    assert sorted(subjects) == sorted(f"#{name}" for name in [*NAMES, "хозяин"])


def test_classes_and_properties_are_declared(folder):
    root = ElementTree.parse(Path(folder) / "ontology.xml").getroot()
    declared = {e.get(ABOUT): [child.get(RESOURCE) for child in e] for e in root}
    assert declared["#Кот"] == [NAMESPACES["owl"] + "Thing"]
    assert declared["#кормит"] == ["#Человек", "#Кот"]
    assert declared["#имя"] == [
        NAMESPACES["owl"] + "Thing",
        NAMESPACES["xsd"] + "string",
    ]


def test_removes_invalid_xml_characters(spark, target):
    triples = [("a\x00", "имя", "b\x0b\ufffec", "string"), ("a", "имя", "bc", "string")]
    assert rows(export_and_read_back(spark, triples, target)) == [
        ("a", "имя", "bc", "string")
    ]


def test_literal_with_only_invalid_characters_becomes_empty(spark, target):
    actual_df = export_and_read_back(spark, [("a", "имя", "\x01", "string")], target)
    assert rows(actual_df) == [("a", "имя", "", "string")]
