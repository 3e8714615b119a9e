"""Pipeline that builds, validates and publishes all web maps in one run."""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from districtlens.execution import run_concurrently
from districtlens.operators.returns import ELECTION_KEY, filter_contest, vtd_votes
from districtlens.operators.topology import Topology, assemble_polygons
from districtlens.plans import defaults
from districtlens.plans.boundary_maps import write_county_extracts
from districtlens.plans.defaults import CENSUS_YEAR, KEEP_MOSAICS, KEEP_OUTLINES
from districtlens.plans.election_maps import PROPERTIES, results_layer
from districtlens.plans.inputs import PLAN_KEY
from districtlens.plans.tract_maps import (
    district_outlines,
    save_demographic_layer,
    write_tract_maps,
)
from districtlens.plans.web_maps import require_stages, web_topology
from districtlens.sources.catalog import load_table, repartition_if_compact
from districtlens.sources.files import WrittenFiles, copy_files
from districtlens.sources.stored import JobOutput
from districtlens.sources.topojson_reader import check_topojson
from districtlens.sources.topojson_writer import write_topojson

STAGES = ("plans", "counties", "tracts", "elections")
PRODUCTS = ("plan", "county", "extract", "tract", "election")
LISTING_SCHEMA = (
    "product string, statefp string, vintage int, n_features bigint, file string"
)


def publish_all_maps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    district: int = defaults.DISTRICT,
    office: str = defaults.OFFICE,
    county: str = defaults.COUNTY_NAME,
    years: Sequence[int] = (),
    skip: Collection[str] = (),
) -> DataFrame:
    """Build and publish the plan, county, tract and election maps, and return their manifest.

    Each map is read back and validated before it is copied to `published/<product>`.
    `years` filters the election maps. Any `STAGES` in `skip` keep their previously published output.
    Tract maps depend on the simplified plans; everything else runs concurrently.
    """
    require_stages(skip, STAGES)
    publisher = _SitePublisher(data_dir, JobOutput(spark, out_dir))
    tract_tasks = (
        [] if "tracts" in skip else [partial(publisher.publish_tracts, district)]
    )
    if "plans" in skip and tract_tasks:
        publisher.simplified_plans.require(
            "cannot build tract maps without stage 'plans'"
        )

    def publish_plans_and_tracts() -> None:
        plan_tasks = (
            []
            if "plans" in skip
            else [partial(publisher.publish_plans, publisher.simplify_plans())]
        )
        run_concurrently(spark, *plan_tasks, *tract_tasks)

    stages = [publish_plans_and_tracts]
    if "counties" not in skip:
        stages.append(partial(publisher.publish_counties, county))
    if "elections" not in skip:
        stages.append(partial(publisher.publish_elections, office, years))
    run_concurrently(spark, *stages)
    return publisher.write_list().drop("file")


class _SitePublisher:
    """Runs the publishing stages. Each writes its own manifests, so later runs can skip it."""

    def __init__(self, data_dir: str, output: JobOutput):
        self.data_dir, self.output = data_dir, output
        self.simplified_plans = output.table("simplified_plans")
        self.lists = {product: output.table(f"{product}_list") for product in PRODUCTS}
        self.drafts = {
            product: output.folder(f"{product}_maps") for product in PRODUCTS
        }

    def simplify_plans(self) -> Topology:
        plans = web_topology(
            repartition_if_compact(self._load("district_plans")),
            PLAN_KEY,
            KEEP_OUTLINES,
        )
        self.simplified_plans.write(assemble_polygons(plans, keep_collapsed=True))
        return plans

    def publish_plans(self, plans: Topology) -> None:
        maps = write_topojson(plans, self.drafts["plan"], "plan")
        self._publish(maps, "plan", col("plan_year"))

    def publish_tracts(self, district: int) -> None:
        outlines = district_outlines(self.simplified_plans.read(), district)
        layer = save_demographic_layer(self.data_dir, outlines, self.output)
        maps = write_tract_maps(
            layer, ["statefp", "vintage"], KEEP_MOSAICS, self.drafts["tract"]
        )
        self._publish(maps, "tract", col("vintage"))

    def publish_counties(self, county_name: str) -> None:
        statewide = web_topology(
            self._load("county_shapes"), ["statefp"], KEEP_OUTLINES
        )
        maps = write_topojson(statewide, self.drafts["county"], "counties")
        self._publish(maps, "county", lit(CENSUS_YEAR))
        _, extracts = write_county_extracts(
            statewide, county_name, self.drafts["extract"]
        )
        self._publish(extracts, "extract", lit(CENSUS_YEAR))

    def publish_elections(self, office: str, years: Sequence[int]) -> None:
        race = filter_contest(self._load("election_returns"), office)
        if years:
            race = race.filter(col("election_year").isin(*years))
        layer = results_layer(self._load("vtd_shapes"), vtd_votes(race), ELECTION_KEY)
        saved_layer = self.output.save("results", layer, by="election_year")
        topology = web_topology(saved_layer, ELECTION_KEY, KEEP_MOSAICS)
        maps = write_topojson(topology, self.drafts["election"], "results", PROPERTIES)
        self._publish(maps, "election", col("election_year"))

    def write_list(self) -> DataFrame:
        manifests = [table.read() for table in self.lists.values() if table.exists()]
        maps = reduce(
            DataFrame.union,
            manifests or [self.output.spark.createDataFrame([], LISTING_SCHEMA)],
        )
        return self.output.save("published_maps", maps)

    def _load(self, name: str) -> DataFrame:
        return load_table(self.output.spark, self.data_dir, name)

    def _publish(self, maps: WrittenFiles, product: str, vintage: Column) -> None:
        validated = check_topojson(maps).withColumns(
            {"product": lit(product), "vintage": vintage}
        )
        copy_files(maps, self.output.folder(f"published/{product}"))
        manifest = validated.select(
            "product", "statefp", "vintage", "n_features", "file"
        )
        self.lists[product].write(manifest)
