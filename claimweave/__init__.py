"""claimweave: patent text mining and map-layer preparation as Spark jobs.

The package turns bulk patent XML into records, extracts names and claim text,
cleans and tokenizes it, weights terms by TF-IDF, trains and queries word
embeddings, and prepares coordinate tables for a map layer.  Every operator is
a function from DataFrame (or Column) to DataFrame (or Column), so the work is
planned by Catalyst and runs on the cluster.

Sub-packages:

* ``functions`` -- Column expressions: text cleaning, XML extraction, geometry.
* ``sources``   -- readers and writers: archive folders, record tables, models.
* ``operators`` -- DataFrame operators: weighting, embeddings, neighbours, maps.
* ``plans``     -- named end-to-end queries over tables in a folder.
* ``streaming`` -- incremental versions of the split, extract, weight,
  synonym and airplane-layer jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (the XML parser, Arrow-batched neighbour
# search) is shipped with the task by value, so executors need no installed
# copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
