"""Query plans by workload: DataFrame in, lazy DataFrame out.

Each module also carries, as module constants, DuckDB SQL that states the same result
over tables registered under their own names; the test suite compares the two.
"""
