"""Text corpus preprocessing for language model training.

Covers filtering (``quality``, ``near_duplicates``, ``secret_scans``, ``scoring``), tokenization and
data layout (``bpe``, ``packing``, ``token_files``, ``sharding``, ``chat``) and vector search
(``neighbours``). ``queries`` runs each of them on a directory of input tables.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise,
null text is treated as empty, each row is a separate document even if its ID is null or duplicated,
and empty input produces empty output. Other columns never affect a result; columns added by an
operator overwrite existing columns of the same name. Each text is processed in full, so task
memory scales only with the length of the longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
