"""Knowledge graph of owners, properties, deals and listed prices."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.owner_lists import owner_ids_from_json
from martwright.functions.text import entity_id, passport
from martwright.operators.joins import REFERENCE_COLUMNS, lookup_join, stack_references
from martwright.operators.triples import Predicate, Vocabulary, build_entity_triples

TABLE = "triples"

# Ontology classes (owner, property, deal, price record) and the ID prefixes of their individuals.
OWNER = "Владелец"
PROPERTY = "ОбъектНедвижимости"
DEAL = "Сделка"
PRICE = "ЦеновойАрхив"
ID_PREFIXES = {OWNER: "Владелец", PROPERTY: "Объект", DEAL: "Сделка", PRICE: "Архив"}

OWNS = Predicate("владеет_объектом", OWNER, PROPERTY)
CONCERNS = Predicate("относится_к_объекту", DEAL, PROPERTY)
SELLER = Predicate("продавец", DEAL, OWNER)
BUYER = Predicate("покупатель", DEAL, OWNER)
LISTS = Predicate("архив_привязан_к_объекту", PRICE, PROPERTY)
LINKS = {
    "owner_id": OWNS,
    "sold_id": CONCERNS,
    "seller_id": SELLER,
    "buyer_id": BUYER,
    "listed_id": LISTS,
}

# Maps each literal attribute to a SQL expression over its class's source table.
ATTRIBUTES = {
    Predicate("фио", OWNER, "string"): "full_name",
    Predicate("паспорт", OWNER, "string"): "passport",
    Predicate("доля", OWNER, "string"): "share",
    Predicate("адрес", PROPERTY, "string"): "address",
    Predicate("тип_объекта", PROPERTY, "string"): "property_type",
    Predicate("площадь", PROPERTY, "float"): "CAST(area AS decimal(38, 1))",
    Predicate("комнаты", PROPERTY, "int"): "rooms",
    Predicate("кадастровый_номер", PROPERTY, "string"): "cadastral_number",
    Predicate("дата_сделки", DEAL, "string"): "deal_date",
    Predicate("цена_сделки", DEAL, "int"): "price",
    Predicate("нотариус", DEAL, "string"): "notary",
    Predicate("дата_изменения", PRICE, "string"): "change_date",
    Predicate("новая_цена", PRICE, "int"): "new_price",
}

# Attributes that serve as an individual's human-readable name.
NAME_PREDICATES = tuple(
    predicate
    for predicate, expr in ATTRIBUTES.items()
    if expr in ("full_name", "address")
)

VOCABULARY = Vocabulary(
    iri="urn:martwright:estate",
    classes=tuple(ID_PREFIXES),
    links=tuple(LINKS.values()),
    attributes=tuple(ATTRIBUTES),
)


@dataclass(frozen=True)
class EstateGraph:
    """A graph over four tables, each keyed by its first column, with the ``ATTRIBUTES`` columns.

    ``properties`` also has ``owner_ids``, an array of distinct IDs. Unique keys guarantee unique
    triples, so the graph needs no deduplication.
    """

    owners: DataFrame
    properties: DataFrame
    prices: DataFrame
    deals: DataFrame

    @classmethod
    def of_raw_tables(
        cls,
        owners: DataFrame,
        properties: DataFrame,
        prices: DataFrame,
        deals: DataFrame,
    ) -> EstateGraph:
        """Build the graph from raw tables, parsing JSON owner lists and deduplicating prices."""
        owners_with_passport = owners.withColumn(
            "passport", passport("passport_series", "passport_number")
        )
        return cls(
            owners_with_passport.selectExpr("*", "string(NULL) AS share"),
            properties.withColumn("owner_ids", owner_ids_from_json("owner_info")),
            prices.distinct(),
            deals,
        )

    def links(self) -> DataFrame:
        """Return the triples that link two individuals, excluding dangling references."""
        resolved = lookup_join(*self._references(), REFERENCE_COLUMNS, "semi")
        # Owner lists are stored on the property, but ownership edges point from owner to property.
        edges = resolved.selectExpr(
            "column_name",
            "if(column_name = 'owner_id', value, row_id) AS source",
            "if(column_name = 'owner_id', row_id, value) AS target",
        )
        return edges.select(
            _map_link_column(
                lambda link: _build_individual_id(link.domain, "source")
            ).alias("subject"),
            _map_link_column(lambda link: F.lit(link.name)).alias("predicate"),
            _map_link_column(
                lambda link: _build_individual_id(link.range, "target")
            ).alias("object"),
            F.expr("string(NULL) AS datatype"),
        )

    def link_counts(self) -> DataFrame:
        """Return the link ``count`` per ``predicate``, aggregating references before the join."""
        references, parent_keys = self._references()
        reference_counts = references.groupBy("column_name", *REFERENCE_COLUMNS).count()
        predicate = _map_link_column(lambda link: F.lit(link.name)).alias("predicate")
        resolved = lookup_join(reference_counts, parent_keys, REFERENCE_COLUMNS, "semi")
        return resolved.groupBy(predicate).agg(F.sum("count").alias("count"))

    def triples(self) -> DataFrame:
        """Return all type, attribute and link triples."""
        triple_dfs = [
            _build_entity_triples(self.owners, OWNER),
            _build_entity_triples(self.properties, PROPERTY),
            _build_entity_triples(self.deals, DEAL),
            _build_entity_triples(self.prices, PRICE),
            self.links(),
        ]
        return reduce(DataFrame.union, triple_dfs)

    def _references(self) -> tuple[DataFrame, DataFrame]:
        """Return all foreign key references, read in one scan per table, and all parent keys."""
        holdings = self.properties.select("property_id", F.explode_outer("owner_ids"))
        sales = self.deals.select(
            self.deals.columns[0], "property_id", "seller_id", "buyer_id"
        )
        listings = self.prices.select(self.prices.columns[0], "property_id")
        child_tables = (
            holdings.toDF("id", "owner_id"),
            sales.toDF("id", "sold_id", "seller_id", "buyer_id"),
            listings.toDF("id", "listed_id"),
        )
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        parent_tables = dict.fromkeys(
            ("owner_id", "seller_id", "buyer_id"), self.owners
        )
        parent_tables |= dict.fromkeys(("sold_id", "listed_id"), self.properties)
        return stack_references(reduce(union_by_name, child_tables), parent_tables)


def _build_individual_id(class_name: str, column: str) -> Column:
    return entity_id(ID_PREFIXES[class_name], column)


def _build_entity_triples(df: DataFrame, class_name: str) -> DataFrame:
    class_attributes = {
        predicate: expr
        for predicate, expr in ATTRIBUTES.items()
        if predicate.domain == class_name
    }
    return build_entity_triples(
        df,
        _build_individual_id(class_name, df.columns[0]),
        class_name,
        class_attributes,
    )


def _map_link_column(build_expr: Callable[[Predicate], Column]) -> Column:
    """Map each reference's ``column_name`` to ``build_expr`` applied to its link predicate."""
    cases = (
        F.when(F.col("column_name") == name, build_expr(link))
        for name, link in LINKS.items()
    )
    return F.coalesce(*cases)
