"""Current inmate roster: transfer eligibility, blocking cases and identity resolution."""
