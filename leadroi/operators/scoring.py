"""How likely recent leads are to become customers, learned from what became of earlier ones."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadroi.operators.attribution import CONVERSION, attributed_conversions_asof, session_channels
from leadroi.operators.matching import PHONE
from leadroi.operators.outcomes import days_to_invoice
from leadroi.operators.touches import sessions_before
from leadroi.settings import Settings

LEAD = ["er_id", "lead_id", "attribution_method"]
#: A lead that no customer follows within so many days counts as lost.
DAYS_TO_CONVERT = 90
#: Weight of the sum of squared coefficients beside the mean log loss.
PENALTY = 0.001
NAMES = ["er_id", "attribution_method", "channel"]


def lead_inputs(calls: DataFrame, forms: DataFrame, customer_keys: DataFrame, sessions: DataFrame, settings: Settings) -> DataFrame:
    """Every lead with its day, whether it converted, the visitor's channel at that time, and the log of its visits until then.

    A lead converts if a customer with its phone or email is first invoiced on its day or up to
    DAYS_TO_CONVERT days later.  Sessions that start at the same time are one visit.
    """
    rows = calls.select("er_id", "lead_id", F.lit(PHONE).alias("attribution_method"), "lead_ts", "client_id").union(forms.select(*LEAD, "lead_ts", "client_id"))
    leads = rows.groupBy(*LEAD).agg(F.min(F.struct("lead_ts", "client_id")).alias("lead")).select(*LEAD, "lead.*")
    won = days_to_invoice(customer_keys, calls, forms).filter(F.col("days_lead_to_invoice") <= DAYS_TO_CONVERT).select(*LEAD, F.lit(1.0).alias("converted"))
    # Channel and visits depend on the visitor and the time only.
    points = leads.filter("client_id is not null").select("client_id", "lead_ts").distinct()
    types = {"revenue": "decimal(38,2)", "month": "date"}
    shaped = points.select(*[c if c in points.columns else F.lit(None).cast(types.get(c, "string")).alias(c) for c in CONVERSION])
    channel = attributed_conversions_asof(shaped, session_channels(sessions), settings).select("client_id", "lead_ts", F.col("last_touch").alias("channel"))
    none = F.lit(None).cast("string")
    starts = sessions.select("google_client_id", "start_time", *[none.alias(c) for c in ("source", "medium", "channel")])
    visits = sessions_before(points, starts, settings).select("client_id", "lead_ts", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("visits"))
    known = points.join(channel, ["client_id", "lead_ts"], "left").join(visits, ["client_id", "lead_ts"], "left")
    return leads.join(won, LEAD, "left").join(known, ["client_id", "lead_ts"], "left").select(
        *LEAD, F.to_date("lead_ts").alias("day"), F.coalesce("converted", F.lit(0.0)).alias("converted"), "channel", F.log1p(F.coalesce("visits", F.lit(0))).alias("visits")
    )


def _named(leads: DataFrame) -> DataFrame:
    """The leads with NULL as a value of its own in the named inputs."""
    return leads.withColumns({f"{c}_input": F.coalesce(F.concat(F.lit("="), c), F.lit("none")) for c in NAMES})


def fit(leads: DataFrame) -> PipelineModel:
    """A logistic regression on whether the leads converted.

    Leads that are alike in all inputs become one weighted row, so training grows with the number of
    different leads.  Values that no lead here has add nothing to a score.  If all leads have the same
    outcome, that is every score.
    """
    rows = _named(leads).groupBy(*[f"{c}_input" for c in NAMES], "visits", "converted").agg(F.count("*").cast("double").alias("n"))
    index = StringIndexer(inputCols=[f"{c}_input" for c in NAMES], outputCols=[f"{c}_index" for c in NAMES], handleInvalid="keep")
    switches = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"{c}_switches" for c in NAMES], dropLast=False)
    inputs = VectorAssembler(inputCols=[*switches.getOutputCols(), "visits"], outputCol="inputs")
    # Spark takes half of regParam as the weight of the squares.
    model = LogisticRegression(
        featuresCol="inputs", labelCol="converted", weightCol="n", regParam=2 * PENALTY, standardization=False, maxIter=1000, tol=1e-10, probabilityCol="chances"
    )
    return Pipeline(stages=[index, switches, inputs, model]).fit(rows)


def scored(model: PipelineModel, leads: DataFrame) -> DataFrame:
    """(er_id, lead_id, attribution_method, score): the probability that each lead converts."""
    return model.transform(_named(leads)).select(*LEAD, vector_to_array("chances")[1].alias("score"))
