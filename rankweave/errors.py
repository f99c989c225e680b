"""Exception types that let a scheduler distinguish between failure modes."""


class BadInputError(ValueError):
    """Input files are malformed or inconsistent with each other."""


class DivergedError(ArithmeticError):
    """Training produced a NaN or infinite factor."""


class ResumeError(ValueError):
    """A saved run cannot be resumed with the given parameters or ratings."""


class NotConvergedError(ArithmeticError):
    """An iterative method hit its iteration limit before converging to its tolerance."""
