"""Entry points for ingesting exports, building the warehouse and profiling sales."""
