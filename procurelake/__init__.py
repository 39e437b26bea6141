"""procurelake: Spark jobs that turn a procurement API data lake into
analysis-ready business tables.

Layers:

* ``functions``: column expressions (JSON values, text cleaning, timestamps);
* ``sources``: attempt-log and dimension readers, lake file and CSV sinks;
* ``operators``: generic DataFrame operators (lake state, records, fusion, joins);
* ``plans``: the procurement jobs, each a function ``(spark, folder) -> DataFrame``;
* ``streaming``: incremental state kept current as new attempts arrive.
"""

__version__ = "0.1.0"
