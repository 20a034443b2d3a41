"""Throng makes large tables k-anonymous on Apache Spark using top-down specialization."""

from throng.errors import (
    InvalidCut,
    InvalidTaxonomy,
    MissingSharedFolder,
    RefusedDelivery,
    ThrongError,
    TooLarge,
    UnreachableAnonymity,
)
from throng.jobs.publish import publish
from throng.operators.frequency import frequency_table, measure_k
from throng.operators.generalize import generalize, generalize_to_level
from throng.operators.microdata import Microdata
from throng.operators.scoring import split_scores
from throng.operators.synthesis import expand, generate
from throng.plans.anonymize import Anonymization, Strategy, anonymize
from throng.plans.criteria import DistinctUnits, Diversity, KAnonymity, OutlierBudget
from throng.sources.csv_files import read_csv, write_csv
from throng.sources.documents import read_taxonomy
from throng.sources.settings import load_edges
from throng.taxonomy import Cut, Taxonomy

__all__ = [
    "Anonymization",
    "Cut",
    "DistinctUnits",
    "Diversity",
    "InvalidCut",
    "InvalidTaxonomy",
    "KAnonymity",
    "Microdata",
    "MissingSharedFolder",
    "OutlierBudget",
    "RefusedDelivery",
    "Strategy",
    "Taxonomy",
    "ThrongError",
    "TooLarge",
    "UnreachableAnonymity",
    "anonymize",
    "expand",
    "frequency_table",
    "generalize",
    "generalize_to_level",
    "generate",
    "load_edges",
    "measure_k",
    "publish",
    "read_csv",
    "read_taxonomy",
    "split_scores",
    "write_csv",
]
