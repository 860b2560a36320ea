"""Tests for looking up class instances in an RDF triple table."""

from martwright.operators.triples import RDF_TYPE, Predicate, class_instances
from martwright.sources.frames import create_small_df
from tests.support import rows


def test_instances_appear_once_per_requested_class_with_optional_name(spark):
    statements = [
        ("a", RDF_TYPE, "Cat"),
        ("a", RDF_TYPE, "Cat"),
        ("a", RDF_TYPE, "Pet"),
        ("a", "name", "Tom"),
    ]
    statements += [("b", RDF_TYPE, "Cat"), ("b", "likes", "Pet")]
    statements += [("c", RDF_TYPE, "Dog"), ("c", "name", "Cat")]
    triples = create_small_df(
        spark, statements, "subject string, predicate string, object string"
    )
    actual = class_instances(
        triples, ["Cat", "Pet"], [Predicate("name", None, "string")]
    )
    assert rows(actual) == [
        ("Cat", "a", "Tom"),
        ("Cat", "b", None),
        ("Pet", "a", "Tom"),
    ]
