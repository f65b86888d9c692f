"""streakscore: start- and stop-rule analysis of ordered item responses on Spark.

Tests whose items are ordered easy to hard are often shortened with a start
rule (begin at an age-appropriate item; go back if the first items are
missed) and a stop rule (end after a run of misses).  This package finds the
runs of correct and incorrect answers in each examinee's responses, locates
basal and ceiling points and start items, tabulates them by age band, helps
choose the rule lengths, rescores the responses under the rules and measures
how far the shortened scores agree with the full ones.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's window, aggregate and reshaping functions.
"""

__version__ = "0.1.0"
