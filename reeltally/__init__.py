"""reeltally: film revenue curation and reporting on Apache Spark.

Raw film catalog and credits dumps are cleaned, deduplicated, linked on title
and runtime, restated in constant money with a monthly price index, and served
as a table with dashboard reports, as lazy DataFrame plans.
"""

__version__ = "0.1.0"
