"""Resolution delay per community board, adjusted for its mix of complaint types."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from civicline.functions.sql import exprs, create_small_dataframe
from civicline.models.fitting import fit_linear_model
from civicline.operators.components import connected_components
from civicline.operators.marts import resolved_requests
from civicline.schema import DOUBLE, TEXT, struct_of
from civicline.scratch import materialize


def fit_board_delay_factors(staged: DataFrame) -> DataFrame:
    """Estimate board delay factors by regressing ln(1 + hours) on type and board fixed effects.

    A factor above 1 means slower than the board's complaint mix predicts. Boards are comparable
    only through shared types, so effects are centered on a request-weighted mean of zero within
    each connected component. Requests are pre-aggregated to one weighted mean per type and board,
    which leaves the least-squares fit unchanged; later steps scale only with the category count.
    """
    group_stats = materialize(
        resolved_requests(staged)
        .filter("complaint_type IS NOT NULL AND community_board IS NOT NULL")
        .groupBy(*exprs("complaint_type", "upper(community_board) AS community_board"))
        .agg(*exprs("count(*) AS requests", "avg(ln(1 + hours)) AS label"))
        .selectExpr(
            "*",
            "'type ' || complaint_type AS type",
            "'board ' || community_board AS board",
        )
    )
    components = connected_components(group_stats.select("type", "board")).toDF(
        "board", "component"
    )

    # Use one type overall and one board per component as reference levels so the fit is unique.
    reference_boards = (
        components.filter("startswith(board, 'board ')")
        .groupBy("component")
        .agg(*exprs("min(board) AS first_board"))
    )
    terms_sql = "array_compact(array(nullif(type, first_type), nullif(board, first_board))) AS terms"
    design = materialize(
        group_stats.join(components.join(reference_boards, "component"), "board")
        .withColumn("first_type", group_stats.selectExpr("min(type)").scalar())
        .selectExpr("*", terms_sql)
    )

    window = "OVER (PARTITION BY component)"
    mean_effect = (
        f"sum(effect * resolved_requests) {window} / sum(resolved_requests) {window}"
    )
    return (
        design.join(_fit_effects(design).toDF("board", "effect"), "board", "left")
        .groupBy("community_board", "component")
        .agg(
            *exprs(
                "sum(requests) AS resolved_requests",
                "coalesce(max(effect), 0) AS effect",
            )
        )
        .selectExpr(
            "community_board",
            "resolved_requests",
            f"exp(effect - {mean_effect}) AS delay_factor",
        )
    )


def _fit_effects(design: DataFrame) -> DataFrame:
    """Fit a coefficient per term, using normal equations or, for very many terms, L-BFGS."""
    effects = []
    if not design.filter("size(terms) > 0").isEmpty():
        regression = LinearRegression(weightCol="requests", tol=1e-14)
        vectorizer_model, model = fit_linear_model(regression, design, "terms")
        effects = zip(
            vectorizer_model.vocabulary,
            model.coefficients.toArray().tolist(),
            strict=True,
        )
    rows = ({"term": term, "effect": effect} for term, effect in effects)
    return create_small_dataframe(
        design.sparkSession, rows, struct_of(term=TEXT, effect=DOUBLE)
    )
