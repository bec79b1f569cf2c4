"""Rank loan accounts by expected loss on Apache Spark.

Expected loss is the probability of default (PD) times the loss given default (LGD) times the exposure
at default (EAD). Given capacity to contact only K accounts, the top K by expected loss are prioritized.
"""

from lossrank.config import LoanLayout, RunOptions
from lossrank.models.loss_model import LossModel
from lossrank.plans.production import (
    rank_with_saved_model,
    refresh_and_rank,
    score_csv_files,
    score_loans,
)
from lossrank.plans.ranking import RankingRun, RunReport, rank_csv_files, rank_loans
from lossrank.profiling.report import inspect_loans
from lossrank.runtime import build_session
from lossrank.sources.csv_loans import read_csv_loans
from lossrank.sources.tables import latest_version, read_latest

__all__ = [
    "LoanLayout",
    "LossModel",
    "RankingRun",
    "RunOptions",
    "RunReport",
    "build_session",
    "inspect_loans",
    "latest_version",
    "rank_csv_files",
    "rank_loans",
    "rank_with_saved_model",
    "read_csv_loans",
    "read_latest",
    "refresh_and_rank",
    "score_csv_files",
    "score_loans",
]
