"""Data sources and sinks: feed definitions, landing files and warehouse tables."""
