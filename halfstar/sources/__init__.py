"""Sources and sinks: input tables, raw ``::`` deliveries and the stage store."""
