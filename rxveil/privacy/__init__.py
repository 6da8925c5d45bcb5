"""Column policy, the pseudonymised layer and residual disclosure risk checks."""
