"""kpiforge: business-analytics jobs as Spark DataFrame plans.

The package turns raw operational tables (orders, shoppers, campaign spend,
checkout experiments, employee rosters, subscription ledgers) into audited,
cleaned tables and the metrics built on them: revenue KPIs, RFM segments,
cohort retention, channel ROI, A/B significance, attrition drivers, MRR,
logo churn, survival cohorts and lifetime value.

Every operator takes and returns a DataFrame, so jobs compose with
``DataFrame.transform`` and run unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
