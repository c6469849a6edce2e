"""What Spark makes of a query, for tests of how often something is computed."""


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()
