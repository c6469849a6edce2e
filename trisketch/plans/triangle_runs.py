"""Requested triangle runs: estimators per settings row, reports and whole jobs.

A graph's edges are the rows of ``edges`` for table graphs and the valid lines of
``edge_lines`` for uploaded text graphs. The edges are joined to the runs of their
graph's settings (a small table, broadcast after a size check, since a graph id has
few values), so every run of every setting is counted in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import affine_hash, seeded_uniform
from trisketch.functions.joins import join_small
from trisketch.functions.partitioning import at_least_cores
from trisketch.functions.stats import small_group_median
from trisketch.operators import coloring, graph, triangles
from trisketch.plans.settings import valid_graph_settings
from trisketch.results import replace_partitions
from trisketch.session import materialize, new_run_folder, pin_small
from trisketch.sources.edge_text import LINE_KEYS, invalid_edge_lines, read_edges
from trisketch.tables import read_table

SETTING = "setting_id"


class GraphInputs:
    """The tables a triangle run reads, loaded once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.edges = read_table(spark, folder, "edges")
        self.edge_lines = at_least_cores(read_table(spark, folder, "edge_lines"))
        self.graphs = read_table(spark, folder, "graphs")
        self.hash_params = read_table(spark, folder, "hash_params")
        self.graph_settings = read_table(spark, folder, "graph_settings")
        self._valid = None

    def valid_settings(self) -> DataFrame:
        if self._valid is None:
            self._valid = pin_small(valid_graph_settings(self.graph_settings, self.graphs, self.hash_params))
        return self._valid

    def text_lines(self) -> DataFrame:
        """Valid lines of uploaded files, each (file, line number) once."""
        return read_edges(self.edge_lines).dropDuplicates(LINE_KEYS)

    def canonical(self) -> DataFrame:
        """Canonical edges of every graph, from table rows and valid uploaded lines; a line stored twice gives one edge anyway."""
        return graph.canonical_edges(self.edges.unionByName(read_edges(self.edge_lines).select("graph_id", "u", "v")))

    def edge_rows(self) -> DataFrame:
        """Edge rows as loaded per graph, repeats and loops included."""
        table = graph.edge_rows(self.edges)
        text = self.text_lines().groupBy("graph_id").agg(F.count("*").alias("edges"))
        return table.unionByName(text).groupBy("graph_id").agg(F.sum("edges").alias("edges"))


def _settings_edges(canon: DataFrame, settings: DataFrame) -> DataFrame:
    return join_small(canon, settings, "graph_id")


def _scaled(c: str = "colors"):
    return F.col(c).cast("long") * F.col(c).cast("long")


def color_runs(settings: DataFrame, hash_params: DataFrame) -> DataFrame:
    """Runs j < repetitions of each setting with its hash row (a, b)."""
    return (settings.select(SETTING, "graph_id", "colors", "repetitions", "family_id")
            .join(hash_params, "family_id").where((F.col("j") >= 0) & (F.col("j") < F.col("repetitions")))
            .select(SETTING, "graph_id", "colors", F.col("j").alias("run"), "a", "b")
            .dropDuplicates([SETTING, "run"]))


def independent_runs(settings: DataFrame) -> DataFrame:
    """Runs r < repetitions of each setting with seed 'salt/r'."""
    return (settings.select(SETTING, "graph_id", "colors", "salt",
                            F.explode(F.sequence(F.lit(0), F.col("repetitions") - 1)).alias("run"))
            .withColumn("seed", F.concat_ws("/", F.col("salt").cast("string"), F.col("run").cast("string"))))


def _listed_runs(settings: DataFrame, hash_params: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Runs of the methods 'color', 'independent' and the two of a single run, and the ``runs`` of :func:`sampled_class_edges`."""
    method = F.col("method")
    color = pin_small(color_runs(settings.where(method == "color"), hash_params))
    indep = pin_small(independent_runs(settings.where(method == "independent")))
    first = F.min(SETTING).over(Window.partitionBy("graph_id", "method"))
    single = pin_small(settings.where(method.isin("partition", "exact")).select(
        SETTING, "graph_id", "colors", "salt", "method", F.lit(0).alias("run"),
        F.when(method == "exact", first).otherwise(F.col(SETTING)).alias("counted")))
    own = F.col(SETTING).alias("counted")
    runs = (color.select(SETTING, "graph_id", "run", _scaled().alias("scale"), own)
            .unionByName(indep.select(SETTING, "graph_id", "run", _scaled().alias("scale"), own))
            .unionByName(single.select(SETTING, "graph_id", "run",
                                       F.when(F.col("method") == "exact", F.lit(1).cast("long"))
                                       .otherwise(_scaled()).alias("scale"), "counted")))
    return color, indep, single, runs


def sampled_class_edges(canon: DataFrame, settings: DataFrame, hash_params: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges of every run of every setting, tagged with the class that keeps them.

    Returns (edges, runs): ``edges`` holds (setting_id, run, cls, u, v), where
    ``cls`` is the shared colour (methods 'color' and 'independent'), the bucket
    ('partition') or 0 ('exact'); a triangle counts for a run when its three edges
    are in one class. ``runs`` lists (setting_id, graph_id, run, scale, counted),
    ``scale`` being C squared for the sampling methods and 1 for the exact count, and
    ``counted`` the setting whose edges the run is counted from: the exact settings of
    a graph share those of the first. All methods go through one triangle count.
    More columns of ``canon`` stay with its edges.
    """
    edge = [c for c in canon.columns if c != "graph_id"]
    cols = [SETTING, "run", "cls", *edge]
    color, indep, single, runs = _listed_runs(settings, hash_params)
    ce = _settings_edges(canon, color)
    cu = affine_hash(F.col("u"), F.col("a"), F.col("b"), F.col("colors"))
    cv = affine_hash(F.col("v"), F.col("a"), F.col("b"), F.col("colors"))
    color_edges = ce.where(cu == cv).select(SETTING, "run", cu.alias("cls"), *edge)
    ie = _settings_edges(canon, indep)
    # Draws come out of a generator: as plain columns, every later filter on the class would repeat them.
    iu, iv = (seeded_uniform(F.col("seed"), [F.col(x)], F.col("colors")) for x in "uv")
    drawn = F.inline(F.array(F.struct(iu.alias("cls"), iv.alias("other"))))
    indep_edges = ie.select(SETTING, "run", *edge, drawn).where("cls = other")
    se = _settings_edges(canon, single.where(F.col(SETTING) == F.col("counted")))
    bucket = F.when(F.col("method") == "partition",
                    seeded_uniform(F.col("salt"), [F.col("u"), F.col("v")], F.col("colors"))).otherwise(F.lit(0))
    single_edges = se.select(SETTING, "run", *edge, F.explode(F.array(bucket)).alias("cls"))
    return color_edges.select(*cols).unionByName(indep_edges.select(*cols)).unionByName(single_edges.select(*cols)), runs


def listed_triangle_counts(closing: DataFrame, settings: DataFrame, hash_params: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(setting_id, run, found) from the rows of :func:`triangles.closing_vertices` of whole graphs, and the ``runs``.

    ``found`` counts the triangles whose three edges :func:`sampled_class_edges` keeps in one class. Where a graph
    is counted exactly anyway, this saves the shuffles of every other run's edges.
    """
    color, indep, single, runs = _listed_runs(settings, hash_params)
    closing = materialize(closing.where(F.size("common") > 0), "closing_vertices")

    def kept(of: DataFrame, first, second, same) -> DataFrame:
        """Triangles whose first edge has equal draws ``first`` and ``second``, and whose last vertex is in the ``same`` class."""
        drawn = F.inline(F.array(F.struct(first.alias("cls"), second.alias("other"))))
        held = _settings_edges(closing, of).select("*", drawn).where("cls = other")
        return held.select(SETTING, "run", F.size(F.filter("common", same)).alias("n"))

    def affine(x):
        return affine_hash(x, F.col("a"), F.col("b"), F.col("colors"))

    def draw(x):
        return seeded_uniform(F.col("seed"), [x], F.col("colors"))

    def bucket(x, y):
        return seeded_uniform(F.col("salt"), [F.least(x, y), F.greatest(x, y)], F.col("colors"))

    src, dst = F.col("src"), F.col("dst")
    exact = _settings_edges(closing, single.where((F.col("method") == "exact") & (F.col(SETTING) == F.col("counted"))))
    counts = [kept(color, affine(src), affine(dst), lambda w: affine(w) == F.col("cls")),
              kept(indep, draw(src), draw(dst), lambda w: draw(w) == F.col("cls")),
              kept(single.where("method = 'partition'"), bucket(src, dst), bucket(src, dst),
                   lambda w: (bucket(src, w) == F.col("cls")) & (bucket(dst, w) == F.col("cls"))),
              exact.select(SETTING, "run", F.size("common").alias("n"))]
    found = counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(counts[3])
    return found.groupBy(SETTING, "run").agg(F.sum("n").alias("found")), runs


def run_estimates(canon: DataFrame, settings: DataFrame, hash_params: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """(setting_id, graph_id, run, estimate) for every run of every setting; empty runs give 0.

    A graph's edges are ranked once for all its runs; with ``hot``, ``canon`` are already ranked. The
    triangles of a graph with an exact setting are found once, and its sampling runs count among them;
    of other graphs only the sampled edges are searched for triangles.
    """
    if hot is None:
        canon, hot = triangles.ranked_edges(join_small(canon, settings.select("graph_id").distinct(), "graph_id", "left_semi"))
    exact = settings.where("method = 'exact'").select("graph_id").distinct()
    listed, sampled = (pin_small(settings.join(exact, "graph_id", how)) for how in ("left_semi", "left_anti"))
    parts = []
    if not listed.isEmpty():
        closing = triangles.closing_vertices(join_small(canon, exact, "graph_id", "left_semi"), hot=hot)
        parts.append(listed_triangle_counts(closing, listed, hash_params))
    if not sampled.isEmpty() or not parts:
        edges, runs = sampled_class_edges(canon, sampled, hash_params)
        counts = triangles.triangle_count(edges, [SETTING, "run", "cls"], hot=triangles.hot_in_groups(hot))
        parts.append((counts.groupBy(SETTING, "run").agg(F.sum("triangles").alias("found")), runs))
    estimates = [runs.join(found.withColumnRenamed(SETTING, "counted"), ["counted", "run"], "left")
                 .select(SETTING, "graph_id", "run", (F.coalesce("found", F.lit(0)) * F.col("scale")).cast("long").alias("estimate"))
                 for found, runs in parts]
    return estimates[0] if len(estimates) == 1 else estimates[0].unionByName(estimates[1])


def color_run_estimates(canon: DataFrame, settings: DataFrame, hash_params: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Estimate of every run of each 'color' setting."""
    return run_estimates(canon, settings.where(F.col("method") == "color"), hash_params, hot)


def median_per_setting(run_estimates: DataFrame) -> DataFrame:
    """Median of the run estimates of each setting (middle pair averaged)."""
    return run_estimates.groupBy(SETTING, "graph_id").agg(small_group_median(F.col("estimate")).alias("median"))


def setting_triangles(canon: DataFrame, settings: DataFrame, hash_params: DataFrame) -> DataFrame:
    """The triangle figure of every valid setting: the exact count, a median of runs, or one estimate."""
    medians = median_per_setting(run_estimates(canon, settings, hash_params))
    return medians.select(SETTING, F.col("median").cast("double").alias("triangles"))


REPORT_COLUMNS = ["setting_id", "graph_id", "name", "edges", "colors", "repetitions", "method", "triangles"]


def assemble_report(settings: DataFrame, graphs: DataFrame, edge_rows: DataFrame, figures: DataFrame) -> DataFrame:
    """Join settings, graph names, edge rows and triangle figures into report rows."""
    names = graphs.select("graph_id", "name")
    return (settings.join(names, "graph_id", "left").join(edge_rows, "graph_id", "left")
            .join(figures, SETTING, "left")
            .select(SETTING, "graph_id", "name", F.coalesce("edges", F.lit(0).cast("long")).alias("edges"),
                    "colors", "repetitions", "method", F.coalesce("triangles", F.lit(0.0)).alias("triangles")))


def report_rows(inputs: GraphInputs, settings: DataFrame, canon: DataFrame) -> DataFrame:
    """Report rows of ``settings`` over the given canonical edges."""
    figures = setting_triangles(canon, settings, inputs.hash_params)
    return assemble_report(settings, inputs.graphs, inputs.edge_rows(), figures)


def triangle_report(spark: SparkSession, folder: str) -> DataFrame:
    """One result row per valid triangle setting."""
    inputs = GraphInputs(spark, folder)
    return report_rows(inputs, inputs.valid_settings(), inputs.canonical())


def median_of_color_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Median of the R colour-run estimates of every valid 'color' setting."""
    inputs = GraphInputs(spark, folder)
    settings = inputs.valid_settings().where(F.col("method") == "color")
    runs = color_run_estimates(inputs.canonical(), settings, inputs.hash_params)
    return median_per_setting(runs).select(SETTING, "graph_id", "median")


def estimator_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Colour-median estimate against the exact count of the same graph."""
    inputs = GraphInputs(spark, folder)
    settings = inputs.valid_settings().where(F.col("method") == "color")
    graph_ids = settings.select("graph_id").distinct()
    ranked, hot = triangles.ranked_edges(join_small(inputs.canonical(), graph_ids, "graph_id", how="left_semi"))
    medians = median_per_setting(color_run_estimates(ranked, settings, inputs.hash_params, hot))
    exact = triangles.triangle_count(ranked, hot=hot)
    out = (settings.select(SETTING, "graph_id", "colors", "repetitions")
           .join(medians.select(SETTING, "median"), SETTING, "left")
           .join(exact, "graph_id", "left"))
    exact_col = F.coalesce("triangles", F.lit(0).cast("long"))
    est = F.coalesce("median", F.lit(0.0))
    return out.select(SETTING, "graph_id", "colors", "repetitions", est.alias("estimate"), exact_col.alias("exact"),
                      F.when(exact_col > 0, F.abs(est - exact_col) / exact_col).alias("rel_error"))


def run_triangle_count_job(inputs: GraphInputs, results_path: str, quarantine_path: str) -> DataFrame:
    """Exact or colour-median counts of uploaded text graphs, stored by setting."""
    text_graphs = inputs.graphs.where(F.col("form") == "text").select("graph_id")
    settings = (inputs.valid_settings().where(F.col("method").isin("color", "exact"))
                .join(text_graphs, "graph_id", "left_semi"))
    graph_ids = settings.select("graph_id").distinct()
    lines = join_small(inputs.edge_lines, graph_ids, "graph_id", "left_semi")
    bad = invalid_edge_lines(lines)
    replace_partitions(bad, quarantine_path, "graph_id", graph_ids)
    valid = read_edges(lines).dropDuplicates(LINE_KEYS)
    edge_rows = valid.groupBy("graph_id").agg(F.count("*").alias("edges"))
    figures = setting_triangles(graph.canonical_edges(valid), settings, inputs.hash_params)
    rows = assemble_report(settings, inputs.graphs, edge_rows, figures)
    stored = replace_partitions(rows.select(*REPORT_COLUMNS), results_path, SETTING)
    return stored.join(settings.select(SETTING), SETTING, "left_semi").select(*REPORT_COLUMNS)


def triangle_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count every uploaded text graph's valid settings into a fresh results table."""
    run = new_run_folder(spark, "triangle_count_job")
    return run_triangle_count_job(GraphInputs(spark, folder), f"{run}/results", f"{run}/quarantine")


ESTIMATE_COLUMNS = ["setting_id", "graph_id", "edges", "colors", "repetitions", "color_estimate",
                    "partition_estimate"]


def run_triangle_estimate_job(inputs: GraphInputs, results_path: str) -> DataFrame:
    """Independent-colour median and random-partition estimate for every 'independent' setting."""
    settings = inputs.valid_settings().where(F.col("method") == "independent")
    edge_rows = pin_small(inputs.edge_rows())
    # Both methods run in one count under keys of their own: 2n and 2n + 1 for the n-th setting.
    numbered = pin_small(settings.withColumn("n", F.row_number().over(Window.orderBy(SETTING)).cast("long")))
    keyed = [numbered.withColumns({SETTING: 2 * F.col("n") + extra, "method": F.lit(method)}).drop("n")
             for extra, method in enumerate(("independent", "partition"))]
    medians = median_per_setting(run_estimates(inputs.canonical(), keyed[0].unionByName(keyed[1]), inputs.hash_params))
    found = medians.select(F.expr(f"{SETTING} div 2").alias("n"), (F.col(SETTING) % 2).alias("extra"), "median").join(
        numbered.select("n", SETTING), "n")
    color = found.where("extra = 0").select(SETTING, F.col("median").alias("color_estimate"))
    part = found.where("extra = 1").select(SETTING, F.col("median").cast("long").alias("partition_estimate"))
    rows = (settings.join(edge_rows, "graph_id", "left")
            .join(color, SETTING, "left").join(part, SETTING, "left")
            .select(SETTING, "graph_id", F.coalesce("edges", F.lit(0).cast("long")).alias("edges"), "colors",
                    "repetitions", F.coalesce("color_estimate", F.lit(0.0)).alias("color_estimate"),
                    F.coalesce("partition_estimate", F.lit(0).cast("long")).alias("partition_estimate")))
    stored = replace_partitions(rows, results_path, SETTING)
    return stored.join(settings.select(SETTING), SETTING, "left_semi").select(*ESTIMATE_COLUMNS)


def triangle_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run both estimators for every 'independent' setting into a fresh results table."""
    run = new_run_folder(spark, "triangle_estimate_job")
    return run_triangle_estimate_job(GraphInputs(spark, folder), f"{run}/results")
