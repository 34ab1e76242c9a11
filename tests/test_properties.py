"""Properties of jobs whose exact output is open: sampling, estimates,
entity resolution, upserts and row-count preservation."""

import math
import os

from pyspark.sql import functions as F

from compare import assert_same
from procurelake.lake import Lake
from procurelake.operators import entities, registry, suppliers
from procurelake.plans import analytics


def bag_rows(df):
    return sorted(tuple((v is None, str(v)) for v in r) for r in df.collect())


def test_bidder_sample_exact_size_sub_bag_repeatable(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        population = analytics.bidder_unpack(spark, folder)
        n = population.count()
        first = analytics.bidder_sample(spark, folder)
        k = first.count()
        assert k == max(1, math.floor(n * 0.01))
        assert first.columns == population.columns
        # sub-bag: no row is used more often than it occurs
        pop = {r[:-1]: r[-1] for r in population.groupBy(*population.columns).count().collect()}
        for row in first.groupBy(*first.columns).count().collect():
            assert row[-1] <= pop[row[:-1]]
        assert bag_rows(first) == bag_rows(analytics.bidder_sample(spark, folder))
    other = analytics.bidder_sample(spark, sf_dir, seed=7)
    assert bag_rows(other) != bag_rows(analytics.bidder_sample(spark, sf_dir))


def test_approximate_distinct_suppliers_within_five_percent(spark, sf_dir):
    fact = Lake.open(spark, sf_dir).fact_orders().filter(F.col("RutSucursal_cuerpo").isNotNull())
    exact = {r["region"]: (r["lines"], r["d"]) for r in fact.groupBy("region").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("RutSucursal_cuerpo").alias("d")).collect()}
    got = analytics.approx_distinct_suppliers_by_region(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        lines, d = exact[r["region"]]
        assert r["lines"] == lines
        assert abs(r["approx_suppliers"] - d) <= 0.05 * d


def test_approximate_quantiles_within_one_percent_of_rank(spark, sf_dir):
    fact = Lake.open(spark, sf_dir).fact_orders().filter(F.col("monto_linea").isNotNull())
    values = {}
    for r in fact.select("region", "monto_linea").collect():
        values.setdefault(r["region"], []).append(r["monto_linea"])
    for r in analytics.approx_amount_quantiles(spark, sf_dir).collect():
        vs = sorted(values[r["region"]])
        n = len(vs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for body, name in pairs:
        find(body)
        if name in by_name:
            a, b = find(body), find(by_name[name])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_name[name] = body
    groups = {}
    for body in parent:
        groups.setdefault(find(body), []).append(body)
    return {b: (min(g), len(g)) for g in groups.values() for b in g}


def test_entity_resolution_matches_union_find(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        lake = Lake.open(spark, folder)
        edges = entities.name_edges([
            lake.silver_tenders().select("RutProveedor_cuerpo", "NombreProveedor"),
            lake.silver_orders().select("RutSucursal_cuerpo", "NombreProveedor"),
            lake.silver_bidders().select("rut_cuerpo", "razon_social"),
        ])
        expected = union_find([(r["body"], r["name"]) for r in edges.collect()])
        got = {r["body"]: (r["entity_id"], r["entity_size"])
               for r in analytics.supplier_entity_resolution(spark, folder).collect()}
        assert got == expected


def test_entity_chains_need_several_rounds(spark):
    # Made-up chain 1-a-2-b-3-c-4 ... linked only through neighbours.
    pairs = [(i, f"n{i}") for i in range(1, 40)] + [(i + 1, f"n{i}") for i in range(1, 40)]
    edges = spark.createDataFrame(pairs, "body long, name string")
    got = {r["body"]: (r["entity_id"], r["entity_size"])
           for r in entities.resolve_entities(edges).collect()}
    assert got == {b: (1, 40) for b in range(1, 41)}


def test_upsert_in_batches_equals_one_batch(spark, sf_dir):
    silver = Lake.open(spark, sf_dir).silver_registry()
    early = silver.filter(F.col("anio_comercial") <= "2023")
    late = silver.filter(~(F.col("anio_comercial") <= "2023") | F.col("anio_comercial").isNull())
    stepwise = registry.upsert_companies(registry.upsert_companies(None, early), late)
    assert_same(stepwise, registry.upsert_companies(None, silver))


def test_registry_merge_never_multiplies_suppliers(spark, sf_dir):
    lake = Lake.open(spark, sf_dir)
    consolidated = suppliers.consolidate_suppliers(lake.fact_tenders(), lake.fact_orders())
    doubled = lake.dim_companies().unionByName(lake.dim_companies())
    merged = suppliers.merge_registry(consolidated, doubled)
    assert merged.count() == consolidated.count()
    assert merged.filter(F.col("region").isNotNull()).count() > 0


def test_session_root_prefers_checkpoint_dir(spark):
    from procurelake.session import shared_root
    root = shared_root(spark)
    assert root.endswith("/procurelake")
    assert os.path.basename(os.path.dirname(root)) == "checkpoints"


def test_alias_table_join_matches_literal_lookup(spark, sf_dir):
    from procurelake.functions.regions import alias_table, standardize_region, standardize_with_table
    lines = Lake.open(spark, sf_dir).staged("order_lines").select("RegionUnidadCompra")
    expected = lines.select(standardize_region("RegionUnidadCompra").alias("region"))
    # A repeated alias row must not multiply lines.
    aliases = alias_table(spark).unionByName(alias_table(spark))
    for bound in (100, 0):  # broadcast, then the shuffle join beyond the bound
        got = standardize_with_table(lines, "RegionUnidadCompra", aliases, broadcast_rows=bound)
        assert_same(got.select("region"), expected)


def test_catalog_counts_lists_published_objects(spark, small_dir):
    from procurelake.plans import refine
    counts = {r["object_name"]: (r["kind"], r["rows"]) for r in refine.catalog_counts(spark, small_dir).collect()}
    assert set(counts) == {
        "dim_calendario", "dim_sii_empresas", "dim_oferentes", "fact_licitaciones", "fact_ordenes_compra",
        "dim_proveedores_consolidada", "v_fact_licitaciones_clean", "v_fact_ordenes_compra_clean",
        "v_fact_licitaciones_dated"}
    assert counts["v_fact_licitaciones_dated"] == ("view", counts["fact_licitaciones"][1])
    assert counts["dim_calendario"] == ("table", 1826)
