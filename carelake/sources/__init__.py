"""Reading deliveries and terminology files; writing versioned outputs, ledgers and reports."""
