"""Training-data preparation for language models.

One module per operator; each takes DataFrames and returns DataFrames:

* ``roles``        repair of chat turn sequences and their rendering
* ``packing``      packing tokenised documents into fixed windows
* ``toxicity``     convolutional toxicity classifier
* ``near_copies``  exact similarity groups over word shingles
* ``neighbours``   approximate nearest neighbours with learned partitions
* ``lines``        reversible removal of lines that many documents repeat
* ``mixing``       temperature mixing of sources into a token budget
* ``quality``      quality classifier on hashed word n-grams
* ``pages``        main text of web pages by tag-path ratios
* ``syncmers``     document fingerprints from closed syncmers
* ``runs``         passages that repeat a few words over and over
* ``filter_audit`` what document filters remove alone and after one another
* ``byte_bpe``     byte-level token ids, and texts decoded from them

``queries`` applies them to the tables of a data folder.
"""
