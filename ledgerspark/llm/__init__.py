"""Preparing text for training language models: one module per operator.

* ``quality``       scores documents with a small network over random-indexing word vectors;
* ``language``      names a document's language with error-correcting output codes;
* ``exact_dedup``   finds equal texts by naming blocks and pairs of names;
* ``near_dedup``    groups texts whose SimHash fingerprints differ in a few bits;
* ``fingerprints``  SimHash over weighted terms and a search within a Hamming radius;
* ``repeats``       removes long passages that occur twice, with suffix arrays;
* ``scoring``       log probabilities from a hierarchical Pitman-Yor model;
* ``mixing``        apportions a token budget to sources;
* ``packing``       fits documents into fixed-length sequences;
* ``archives``      writes and reads WARC archives without repeated payloads;
* ``queries``       wires a folder of tables through each of them.

Operators take DataFrames and column names. They tell rows apart by the row's place in its
table (``row_id``), so repeated and null document ids are fine; a table must therefore be read
the same way twice, as files and checkpoints are. Columns an operator does not name are ignored,
whatever they are called.
"""
