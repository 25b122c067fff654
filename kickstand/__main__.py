from kickstand.cli import main

main()
