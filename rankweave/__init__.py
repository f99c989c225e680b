"""Low-rank factorization of large, sparse rating matrices on Spark."""

import sys

from pyspark import cloudpickle

from rankweave.errors import (
    BadInputError,
    DivergedError,
    NotConvergedError,
    ResumeError,
)
from rankweave.jobs.factorize import evaluate_export, export_factors, factorize_files
from rankweave.model import FactorModel
from rankweave.operators.allocation import allocate
from rankweave.operators.evaluation import rmse, total_loss
from rankweave.operators.ratings import usable_ratings
from rankweave.operators.scoring import predict
from rankweave.session import build_session
from rankweave.training.blending import Blend, Member
from rankweave.training.config import TrainingConfig
from rankweave.training.explanation import explain
from rankweave.training.resumable import SavedRun
from rankweave.training.sgd import fit

__all__ = [
    "BadInputError",
    "Blend",
    "DivergedError",
    "FactorModel",
    "Member",
    "NotConvergedError",
    "ResumeError",
    "SavedRun",
    "TrainingConfig",
    "allocate",
    "build_session",
    "evaluate_export",
    "explain",
    "export_factors",
    "factorize_files",
    "fit",
    "predict",
    "rmse",
    "total_loss",
    "usable_ratings",
]

# Pickle kernels by value so that executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
