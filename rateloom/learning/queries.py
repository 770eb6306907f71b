"""Queries that fit each model on a directory of input tables and store it in scratch space."""

from pyspark.sql import DataFrame, SparkSession
from rateloom.model.inputs import Inputs
from rateloom.sources.scratch import keeps_only_result, scratch_path
