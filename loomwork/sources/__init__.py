"""Sources and sinks: raw snapshot runs, generations, inventories, exports."""
