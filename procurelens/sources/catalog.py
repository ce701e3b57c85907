"""Tables and views found by name among several namespaces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


class MissingRelation(LookupError):
    pass


def find_relations(spark: SparkSession, names: Sequence[str], namespaces: Sequence[str]) -> dict[str, tuple[str, str]]:
    """Namespace and spelling of each wanted name, from the first of ``namespaces`` that has a table or view of that name.

    Letter case doesn't matter, and namespaces that don't exist are skipped.
    Names found nowhere raise MissingRelation, which lists them all.
    """
    found: dict[str, tuple[str, str]] = {}
    for namespace in filter(spark.catalog.databaseExists, namespaces):
        held = {t.name.lower(): t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary}
        for name in names:
            if name.lower() in held:
                found.setdefault(name, (namespace, held[name.lower()]))
    missing = [n for n in names if n not in found]
    if missing:
        raise MissingRelation(f"{', '.join(missing)} not found in {', '.join(namespaces)}")
    return found
