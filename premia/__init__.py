"""premia: the life cycle of a tabular regression model as Spark jobs.

Raw applicant batches are validated, cleaned, encoded and profiled; seeded
splits feed linear and tree models; scored rows are explained with Shapley
values; serving and feedback logs are monitored; and drift or error decides
when to retrain.  Every step is a DataFrame, MLlib or Structured Streaming
operator that takes column names as arguments.
"""

__version__ = "0.1.0"
