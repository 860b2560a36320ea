"""Read and write triples as RDF/XML documents compatible with ontology tools.

An export is a folder with ``ontology.xml``, which declares the vocabulary, and any number of
files under ``section=individuals``. Every file is a complete document.
"""

from __future__ import annotations

import posixpath
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.sql_text import literal, alias_expressions, quoted
from martwright.operators.triples import RDF_TYPE, Vocabulary
from martwright.sources import exports, filesystem

# The W3C namespaces of RDF, RDF Schema, OWL and XML Schema.
NAMESPACES = {
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs": "http://www.w3.org/2000/01/rdf-schema#",
    "owl": "http://www.w3.org/2002/07/owl#",
    "xsd": "http://www.w3.org/2001/XMLSchema#",
}
ROOT = "rdf:RDF"
INDIVIDUAL = "owl:NamedIndividual"

INVALID_XML_CHARS = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def to_xml_elements(triples_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Group triples into one XML element row per subject, removing invalid XML characters.

    Each element is built in memory, so this suits graphs where a catalogue bounds the number of
    triples per subject.
    """

    def build_children_sql(predicate: str, fields_sql: str) -> str:
        objects_sql = f"sort_array(collect_set(if(predicate = {literal(predicate)}, object, NULL)))"
        return f"transform({objects_sql}, value -> struct({fields_sql}))"

    resource_sql = "'#' || value AS `_rdf:resource`"
    elements = {
        name: build_children_sql(name, resource_sql)
        for name in _link_predicate_names(vocabulary)
    }
    for attribute in vocabulary.attributes:
        datatype = literal(NAMESPACES["xsd"] + attribute.range)
        fields_sql = f"{datatype} AS `_rdf:datatype`, value AS _VALUE"
        elements[attribute.name] = build_children_sql(attribute.name, fields_sql)
    sanitized = {
        name: F.regexp_replace(name, INVALID_XML_CHARS, "")
        for name in ("subject", "object")
    }
    by_subject = triples_df.withColumns(sanitized).groupBy(
        F.expr("'#' || subject AS `_rdf:about`")
    )
    return by_subject.agg(*alias_expressions(**elements))


def write_elements(elements: DataFrame, folder: str, vocabulary: Vocabulary) -> None:
    """Write the result of ``to_xml_elements`` and the vocabulary's declarations to a new folder."""
    root_tag = " ".join(
        [ROOT, *(f'{k}="{v}"' for k, v in _root_attributes(vocabulary).items())]
    )
    # Without a partition column, a task with no rows writes an empty file, which is invalid XML.
    writer = elements.withColumn("section", F.lit("individuals")).write.partitionBy(
        "section"
    )
    writer.xml(folder, rootTag=root_tag, rowTag=INDIVIDUAL, validateName=False)
    filesystem.create_text(
        elements.sparkSession, f"{folder}/ontology.xml", _build_ontology_xml(vocabulary)
    )


def read_rdf_xml(spark: SparkSession, path: str, vocabulary: Vocabulary) -> DataFrame:
    """Read the individuals in a file or folder as triples, limited to the given vocabulary."""
    exports.recover_pending_swap(spark, posixpath.dirname(path.rstrip("/")) or ".")
    links = _link_predicate_names(vocabulary)
    fields = [
        f"{quoted(name)} array<struct<`_rdf:resource`: string>>" for name in links
    ]
    fields += [
        f"{quoted(attribute.name)} array<string>" for attribute in vocabulary.attributes
    ]
    individuals_df = (
        spark.read.schema(", ".join(["`_rdf:about` string", *fields]))
        .options(ignoreSurroundingSpaces=False, recursiveFileLookup=True)
        .xml(path, rowTag=INDIVIDUAL, mode="FAILFAST")
    )

    def build_triples_sql(predicate: str, value: str, datatype: str) -> str:
        fields_sql = f"{literal(predicate)} AS predicate, {value} AS object, {datatype} AS datatype"
        return f"transform(coalesce({quoted(predicate)}, array()), child -> struct({fields_sql}))"

    exprs = [
        build_triples_sql(
            name, _local_name_sql("child.`_rdf:resource`"), "string(NULL)"
        )
        for name in links
    ]
    exprs += [
        build_triples_sql(a.name, "child", literal(a.range))
        for a in vocabulary.attributes
    ]
    return individuals_df.selectExpr(
        f"{_local_name_sql('`_rdf:about`')} AS subject",
        f"inline(concat({', '.join(exprs)}))",
    )


def _link_predicate_names(vocabulary: Vocabulary) -> list[str]:
    return [RDF_TYPE, *(predicate.name for predicate in vocabulary.links)]


def _local_name_sql(iri_sql: str) -> str:
    return f"if(startswith({iri_sql}, '#'), substr({iri_sql}, 2), {iri_sql})"


def _root_attributes(vocabulary: Vocabulary) -> dict[str, str]:
    prefixes = {f"xmlns:{prefix}": iri for prefix, iri in NAMESPACES.items()}
    return {**prefixes, "xmlns": f"{vocabulary.iri}#", "xml:base": vocabulary.iri}


def _build_ontology_xml(vocabulary: Vocabulary) -> str:
    """Build a document declaring the classes and properties, with property domains and ranges."""
    owl_thing = NAMESPACES["owl"] + "Thing"
    root = ElementTree.Element(ROOT, _root_attributes(vocabulary))

    def add_declaration(tag: str, about: str, **relations: str) -> None:
        element = ElementTree.SubElement(root, f"owl:{tag}", {"rdf:about": about})
        for relation, resource in relations.items():
            ElementTree.SubElement(
                element, f"rdfs:{relation}", {"rdf:resource": resource}
            )

    add_declaration("Ontology", vocabulary.iri)
    for name in vocabulary.classes:
        add_declaration("Class", f"#{name}", subClassOf=owl_thing)
    for tag, predicates, range_prefix in (
        ("ObjectProperty", vocabulary.links, "#"),
        ("DatatypeProperty", vocabulary.attributes, NAMESPACES["xsd"]),
    ):
        for predicate in predicates:
            domain = f"#{predicate.domain}" if predicate.domain else owl_thing
            add_declaration(
                tag,
                f"#{predicate.name}",
                domain=domain,
                range=range_prefix + predicate.range,
            )
    ElementTree.indent(root)
    return ElementTree.tostring(root, encoding="UTF-8", xml_declaration=True).decode()
